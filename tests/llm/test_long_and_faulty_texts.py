"""Texts with very many matches, and pages with faulty tags; all made up for the tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tidemark.llm.page_text import page_blocks
from tidemark.llm.secret_scan import find_secrets, redact_secrets
from tidemark.llm.spans import covered, listed, spans


def texts(seed: int) -> list[str]:
    random.seed(seed)
    return ["".join(random.choice(["ab", "b", "é", " ", "a1", "\n", "x22"]) for _ in range(random.choice([0, 3, 40, 3000]))) for _ in range(30)]


@pytest.mark.parametrize("pattern", ["[0-9]+", "ab?", "é|b", "x22"])
def test_places_and_covering_equal_python(spark, pattern):
    rows = texts(len(pattern))
    found = spans(F.col("text"), pattern, "k", 0)
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "id int, text string").select(
        "id", listed(found).alias("found"), covered(F.col("text"), found, "#").alias("covered")).orderBy("id")
    for text, row in zip(rows, frame.collect()):
        assert row.found == ",".join(f"k:{m.start()}:{m.end()}" for m in re.finditer(pattern, text))
        assert row.covered == re.sub(pattern, "#", text)


def test_overlapping_spans_get_one_mark_across_parts(spark):
    text = "0123456789" * 200
    pairs = [(k, k + (900 if k == 500 else 3)) for k in range(0, 1990, 5)]
    made = F.array(*(F.struct(F.lit(a).cast("bigint").alias("start"), F.lit(b).cast("bigint").alias("end"), F.lit(0).alias("rank"),
                              F.lit("k").alias("kind"), F.lit("").alias("found")) for a, b in pairs))
    expected, at = "", 0
    for a, b in pairs:
        if a >= at:
            expected, at = expected + text[at:a] + "#", b
        else:
            at = max(at, b)
    assert spark.range(1).select(covered(F.lit(text), made, "#")).first()[0] == expected + text[at:]


def test_a_text_with_very_many_secrets_ends_soon(spark):
    text = "".join(f"token={k:08d} " for k in range(50_000))  # made-up credentials
    frame = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    begin = time.monotonic()
    assert find_secrets(frame).select(F.size("_found")).first()[0] >= 50_000
    assert len(redact_secrets(frame).first()["text"]) < len(text)
    assert time.monotonic() - begin < 60


@pytest.mark.parametrize("page, expected", [
    ("<p class=\"a\"\">Main text here.</p>", ["Main text here."]),
    ("<p title=it's>Main text here.</p><p>It isn't lost.</p><p>Third.</p>", ["Main text here.", "It isn't lost.", "Third."]),
    ("<p title = 'a > b' x=\"1 > 2\">Text</p>", ["Text"]),
    ("<p title=\"never closed>Text</p><p>More</p>", ["Text", "More"]),
    ("<a 'b'>x</a> 1 < 2 <b", ["x 1 < 2 <b"]),
    ("<p>" + "<i a='1' b=\"2\" c=3>w</i> " * 50_000, ["w " * 49_999 + "w"])])
def test_tags_with_stray_quotes(page, expected):
    assert [text for _, text, _ in page_blocks(page)] == expected
