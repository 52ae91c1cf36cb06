"""Each operator against a plain version of itself, over small rows made up for the tests."""

import collections
import hashlib
import io
import itertools
import random
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.chunk_dedup import repeated_passages
from tidemark.llm.jaccard_join import met_in_cells, similar_documents
from tidemark.llm.layouts import MAIN, made_up_pages
from tidemark.llm.line_rules import LineLimits, apply_quality_rules, quality_rules
from tidemark.llm.mixing import mix_sources, mixed_documents
from tidemark.llm.page_text import BlockVectors, extract_text, fitted, page_blocks
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.positional_index import benchmark_hits
from tidemark.llm.quality_model import score_quality
from tidemark.llm.secret_scan import RULES, find_secrets, redact_secrets, required_words
from tidemark.llm.spans import listed
from tidemark.llm.warc_zip import archive_pages, read_packages, zip_members

SCHEMA = "doc_id bigint, text string, source string, size int, key string"
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ta", "ri", "no", "le", "su", "é"]) for _ in range(rng.randint(1, 5))) for _ in range(n)]
    return " ".join(w + (".\n" if rng.random() < 0.05 else "") for w in words)


@pytest.fixture(scope="module")
def rows():
    """Prose, near and exact copies, a shared line, a very long text, and null, empty and blank ones."""
    texts = [prose(k, 120) for k in range(30)]
    texts += [texts[0], texts[1].replace(" ", "  "), texts[2] + " more", texts[3].replace("ta", "TA"), "x" * 30_000, prose(99, 20_000)]
    texts = [t + "\nAll rights reserved by nobody." if k < 20 else t for k, t in enumerate(texts)]
    texts += [None, "", " \n\t", "one", "one two", "One  TWO", texts[5]]
    found = [(k, t, None if k % 7 == 0 else f"s{k % 3}", k, "k") for k, t in enumerate(texts)]
    return [*found, found[4], found[4]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_counts(documents, rows):
    def plain(text):
        text = text or ""
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        again = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    got = quality_rules(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((r[0], *plain(r[1])) for r in rows)


def test_shared_lines_are_removed_and_copies_keep_theirs(spark):
    same = prose(1, 200)
    rows = [(k, f"{prose(k + 100, 80)}\nShared line of this host\nown {k}", "a", 0, "") for k in range(40)]
    rows += [(100 + k, f"{same} changed{k}\n{prose(7, 80)}", "b", 0, "") for k in range(40)]
    kept = apply_quality_rules(spark.createDataFrame(rows, SCHEMA), limits=LineLimits(documents=10)).collect()
    texts = {r.doc_id: r.text for r in kept}
    assert len(texts) == 80
    assert not any("Shared line" in t for t in texts.values())
    assert all(texts[r[0]] == r[1] for r in rows if r[2] == "b")


def test_lines_of_many_documents_are_removed_beside_many_near_copies(spark):
    """However many documents share a line, few different words and a crowd of copies don't hide it."""
    same = prose(1, 200)
    rows = [(k, f"{prose(k + 100, 80)}\nShared line of this host", "a", 0, "") for k in range(600)]
    rows += [(1000 + k, f"{same} changed{k}\nLine of one text\nShared line of this host", "a", 0, "") for k in range(1500)]
    texts = {r.doc_id: r.text for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(texts) == len(rows)
    assert not any("Shared line" in t for t in texts.values())
    assert all("Line of one text" in texts[1000 + k] for k in range(1500))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents(documents, rows, size, percent):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, group = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    want = collections.Counter((r[0], len(s), min(rows[k][0] for k, g in enumerate(group) if g == group[i]))
                               for i, (r, s) in enumerate(zip(rows, sets)))
    got = similar_documents(documents, size=size, similarity=percent / 100).collect()
    assert collections.Counter(map(tuple, got)) == want


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [(1, "call (212) 555 0199 or ann (at) mail (dot) org, +1 (212) 555-0199 x"), (2, "order 12345678 total 20240311"), (3, None),
            (4, "é a@b.c d@e.f.g@h.i 1.2.3.4.5.6.7.8 999.1.1.1"), (5, "4111 1111 1111 1111, 4111 1111 1111 1112"), (6, "1" * 20_000), (7, "")]
    got = dict(find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", listed(F.col("_found"))).collect())
    assert got == {1: "number:5:19,disguised:23:46,phone:48:65", 2: "", 3: "", 4: "email:2:7,email:8:15,ip:20:27,ip:28:35",
                   5: "card:0:19", 6: "", 7: ""}


def test_numbers_beside_other_numbers(spark):
    # Made-up numbers; the account number is the usual specimen.
    texts = ["call 555-123-4567 3pm", "call 555-123-4567 555-987-6543", "ssn 123-45-6789 12", "account DE89 3704 0044 0532 0130 00 now",
             "tel 01 23 45 67 89 12", "order 12345678 87654321"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = dict(found.select("doc_id", F.col("_found.found")).collect())
    assert got == {0: ["555-123-4567"], 1: ["555-123-4567", "555-987-6543"], 2: ["123-45-6789"], 3: ["DE89 3704 0044 0532 0130 00"],
                   4: ["01 23 45 67 89"], 5: []}


def test_block_labels_on_unseen_pages():
    vectors, pages, labels = BlockVectors(), [], []
    for page in made_up_pages(150, seed=5):
        blocks = page_blocks(page)
        labels.append([MAIN in path for path, _, _ in blocks])
        pages.append(vectors([(tuple(n for n in path if n != MAIN), text, links) for path, text, links in blocks]))
    assert np.mean(np.concatenate(fitted().label(pages)) == np.concatenate(labels)) > 0.98


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>var x='<p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>News &amp; more</h1><p>First  part<br>goes <b>on</b>.<p>Second.</article><footer>&copy; us</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[1] == "News & more\n\nFirst part goes on.\n\nSecond." and got[2] == got[3] == ""


def test_scripts_end_at_their_own_end_tag():
    page = ("<p>One</p><script>for(var i=0;i<n;i++){f('<!--');}</script><p>Two</p><STYLE>a<b{}</Style >"
            "<p>Three</p><script>if(a<b)g();</scripts></script><p>Four</p><script>x<y")
    assert [text for _, text, _ in page_blocks(page)] == ["One", "Two", "Three", "Four"]


def test_secrets(spark):
    assert required_words(RULES[0].pattern) == {"password", "passwd", "secret", "token", "apikey", "api_key"}
    assert required_words(r"(?:ab)?[0-9]+x") == set()
    # Made-up credentials.
    rows = [(1, "é Token = 'abc.defg' password: abc"), (2, "AKIA" + "Z" * 16 + " AKIA12"), (3, "x" + "0f" * 12), (4, None), (5, "token")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = dict(find_secrets(table).select("doc_id", listed(F.col("_found"))).collect())
    assert got == {1: "assign:2:19", 2: "access:0:20", 3: "hex:1:25", 4: "", 5: ""}
    assert {r.doc_id: r.text for r in redact_secrets(table).collect()} == {
        1: "é [SECRET]' password: abc", 2: "[SECRET] AKIA12", 3: "x[SECRET]", 4: None, 5: "token"}


def test_benchmark_hits(spark, documents, rows):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    items = [("a", " ".join(words(rows[3][1])[20:45])), ("b", "One two"), ("c", None), ("d", prose(500, 40)), ("a2", rows[8][1][:200])]
    want = collections.Counter()
    for row in rows:
        own, hit, found = words(row[1]), set(), set()
        for name, text in items:
            item = words(text)
            n = min(10, len(item))
            for i, j in itertools.product(range(len(item) - n + 1 if n else 0), range(len(own) - n + 1)) if len(own) < 1000 else ():
                if own[j:j + n] == item[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(name)
        want[row[0], len(own), tuple(sorted(hit)), tuple(sorted(found))] += 1
    got = benchmark_hits(documents, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert collections.Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in got) == want


def test_quality_scores_on_held_out_documents(spark):
    rows = [(k, prose(k, 150) if k % 2 else prose(k, 150).replace(" ", "%% ")) for k in range(400)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id int, quality int")
    scores = score_quality(spark.createDataFrame(rows, "doc_id int, text string"), labels, F.col("doc_id") < 200).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scores if 200 <= r.doc_id < 400]) > 0.95


def test_mix_reaches_its_targets(spark):
    rng = random.Random(0)
    rows = [(k, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", None]), 0, "") for k in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(table, part_rows=100).collect()
    sizes = {r[0]: len(r[1].split()) for r in rows}
    assert all(r.size == sizes[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in got)
    by_target = collections.Counter()
    for r in got:
        by_target[r.target] += r.taken
    assert len(by_target) == 3 and abs(sum(by_target) / sum(sizes.values()) - 1.5) < 1e-9
    assert all(abs(taken / target - 1) < 0.02 for target, taken in by_target.items())
    assert sorted(got) == sorted(mix_sources(table.repartition(7), part_rows=100).collect())
    assert mixed_documents(table, part_rows=100).count() == sum(r.copies for r in got)


def test_archives_round_trip(spark):
    rows = [(k, f"http://x/{k}", "é<p>" + "same" * 40 if k % 5 == 0 else f"<p>{k}") for k in range(60)] + [(60, None, None), (61, "u", "")]
    packages = archive_pages(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(4))
    got = {int(r.id): r for r in read_packages(packages).collect()}
    assert len(got) == len(rows)
    for k, _, page in rows:
        body = (page or "").encode()
        assert got[k].payload_digest == hashlib.sha256(body).hexdigest() and got[k].payload_bytes == len(body)
        assert (got[k].refers_to, got[k].payload) == (("0", None) if k % 5 == 0 and 0 < k < 60 else (None, body))


def test_zip64_directory():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    file = File()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"hello")
        for k in range(66_000):  # more members than the old directory can count
            package.writestr(f"m{k}", b"")
    begin, length = zip_members(file)["a"]
    assert file.getvalue()[begin:begin + length] == b"hello"


def test_repeated_passages(spark):
    passage = prose(1000, 60)
    rows = [(k, f"{prose(k, 100)} {passage if k < 3 else ''} {prose(k + 50, 100)}") for k in range(8)] + [(8, None), (9, ""), (3, prose(3, 100))]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2}
    assert all(dict(rows[:8])[r.doc_id][r.start:r.end] in f" {passage} " and r.first_id == 0 and r.removable == (r.doc_id > 0) for r in got)


def test_the_first_copy_of_a_passage_stays(spark):
    licence, text, unnamed = prose(1, 12), f"{prose(2, 80)} ", prose(5, 90)
    copy = f"{text}{licence} {prose(3, 80)}"
    rng = random.Random(0)
    chinese = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(200))
    rows = [(1, f"{prose(4, 50)} {licence} {prose(6, 50)}"), (5, copy), (9, copy), (20, chinese), (21, f"{prose(7, 30)} {chinese}"),
            (None, unnamed), (None, unnamed), (None, copy)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    removable = collections.Counter()
    for r in got:
        removable[r.doc_id, r.removable] += r.n_words
    assert removable[5, True] == 0 and removable[5, False] > 120
    assert removable[9, True] == len(copy.split()) and removable[9, False] == 0
    assert removable[20, False] > 140 and removable[21, True] > 140
    assert removable[None, True] == len(copy.split()) + 90 and removable[None, False] == 90


def test_passages_of_texts_with_one_id_stay_apart(spark):
    first, second = prose(1, 60), prose(4, 60)
    rows = [(0, f"{first} {second}")]
    for k in range(40, 80):
        rows += [(k, f"{first} {k} {prose(200 + k, 90)}"), (k, f"{prose(100 + k, k)} {k} {second}")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).filter("doc_id > 0").collect()
    texts = collections.defaultdict(list)
    for k, text in rows:
        texts[k].append(text)
    assert len(got) == 80
    assert [r for r in got if not any(text[r.start:r.end].strip() in rows[0][1] for text in texts[r.doc_id] if r.end <= len(text))] == []


def test_pipeline_stages_with_null_and_repeated_ids(spark, work):
    copy, leak = prose(1, 120), prose(2, 40)
    rows = [(None, prose(10, 120)), (None, prose(11, 120)), (5, prose(12, 120)), (5, prose(13, 120)),
            (7, copy), (3, copy), (None, copy), (None, f"{prose(14, 120)} {leak}"), (5, f"{prose(15, 120)} {leak}"), (None, None)]
    docs = spark.createDataFrame([(k, t, "s", 0, "k") for k, t in rows], SCHEMA)
    kept = corpus_pipeline.near_duplicates(spark, docs, work)
    want = [row for row in rows if row not in [(7, copy), (None, copy)]]
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(want)
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{work}/benchmark.parquet")
    clean = corpus_pipeline.decontamination(spark, kept, work).collect()
    assert collections.Counter((r.doc_id, r.text) for r in clean) == collections.Counter(
        row for row in want if leak not in (row[1] or ""))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (quality_rules(empty), similar_documents(empty), find_secrets(empty), mix_sources(empty), repeated_passages(empty),
                   find_personal_data(empty), benchmark_hits(empty, spark.createDataFrame([], "item_id int, text string")),
                   score_quality(empty, spark.createDataFrame([], "doc_id int, quality int"), F.lit(True))):
        assert result.count() == 0


def test_only_sets_that_share_enough_of_their_prefixes_are_compared_in_full(spark):
    rows = [(1, 7, 2, [1, 2, 3]), (2, 7, 3, [2, 3, 4]), (3, 7, 2, [3, 9]), (4, 7, 1, [9]), (5, 7, 2, [1, 4]),
            (1, 8, 2, [1, 2, 3]), (5, 8, 2, [1, 4]), (6, 9, 1, [1])]
    cells = spark.createDataFrame(rows, "set_id bigint, cell bigint, matches int, shingles array<bigint>")
    # 3 and 4 share one shingle, which is enough for 4; all others need two.
    assert sorted(map(tuple, met_in_cells(cells).collect())) == [(1, 7), (2, 7), (3, 7), (4, 7)]
