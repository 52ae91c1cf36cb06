"""Search for credentials in texts through a trigram index.

Each rule is a regular expression.  From it follows which trigrams a text must hold to match: all
trigrams of one of the literal words that every match contains.  An inverted index lists the texts
of each trigram that some rule asks for; intersecting the lists leaves few texts, and only these are
searched with the expression.  A rule without such a word has no trigrams and searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import covered, none, spans
from .staging import staged


@dataclass(frozen=True)
class Rule:
    """``pattern`` in the syntax that Java and Python share; ``least`` characters in its ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Public formats of credentials: the first three also occur in any hand-written configuration.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{20,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def required_words(pattern: str) -> set[str]:
    """Words of which every match of the pattern holds at least one, in lower case; empty if none is sure.

    Of all places in the pattern the one with the longest words counts, and it needs three letters.
    """
    words = _literals(re._parser.parse(pattern))[1]
    return words if _shortest(words) >= 3 else set()


def _shortest(words: set[str]) -> int:
    return min(map(len, words), default=0)


def _literals(items) -> tuple[set[str] | None, set[str]]:
    """All strings that a parsed pattern matches (None: too many), and the best required words in it."""
    run, whole, best = {""}, True, set()
    for kind, value in items:
        step, inside = None, set()
        if kind is re._constants.LITERAL:
            step = {chr(value).lower()}
        elif kind is re._constants.SUBPATTERN:
            step, inside = _literals(value[-1])
        elif kind is re._constants.BRANCH:
            parts = [_literals(branch)[0] for branch in value[1]]
            step = None if None in parts else set().union(*parts)
        elif kind is re._constants.MAX_REPEAT and value[:2] == (0, 1):
            part = _literals(value[2])[0]
            step = None if part is None else part | {""}
        best = max(best, inside, key=_shortest)
        if step is None or len(run) * len(step) > 32:
            best, run, whole = max(best, run, key=_shortest), {""}, False
        else:
            run = {a + b for a in run for b in step}
    return (run if whole else None), max(best, run, key=_shortest)


def trigram_queries(rules: tuple[Rule, ...]) -> list[tuple[str, str, str, int]]:
    """(kind, word, trigram, trigrams of the word): a text may match if it holds all of one word's trigrams."""
    return [(rule.kind, word, gram, len(grams)) for rule in rules for word in sorted(required_words(rule.pattern))
            for grams in [{word[i:i + 3] for i in range(len(word) - 2)}] for gram in sorted(grams)]


def trigram_index(documents: DataFrame, text: str, grams: list[str]) -> DataFrame:
    """Postings: a row (``gram``, ``digest`` of the text) for each of the ``grams`` that a text holds."""
    lower = F.lower(text)
    held = F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(g)), F.lit(g)) for g in grams)))
    return staged(documents.select(F.xxhash64(text).alias("digest"), F.explode(held).alias("gram")), "trigrams")


def find_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All matches of the rules in every text: the input's columns and ``_found`` (see :mod:`.spans`).

    Spans are counted in code points, the end exclusive.  Matches of different rules may overlap.  A null or
    empty text has none.  Every input row gives one row.
    """
    queries = trigram_queries(rules)
    spark = documents.sparkSession
    asked = spark.createDataFrame(queries, "kind string, word string, gram string, needed int")
    postings = trigram_index(documents, text, sorted({q[2] for q in queries}))
    candidates = (postings.distinct().join(F.broadcast(asked), "gram").groupBy("digest", "kind", "word")
                  .agg(F.count("*").alias("held"), F.first("needed").alias("needed")).filter("held = needed")
                  .groupBy("digest").agg(F.collect_set("kind").alias("_kinds")).withColumnRenamed("digest", "_digest"))
    indexed = {q[0] for q in queries}
    found = [spans(F.col(text), rule.pattern, rule.kind, rank,
                   F.array_contains("_kinds", rule.kind) if rule.kind in indexed else F.col(text).rlike(rule.pattern),
                   lambda match, rule=rule: F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least)
             for rank, rule in enumerate(rules)]
    return (documents.withColumn("_digest", F.xxhash64(text)).join(candidates, "_digest", "left")
            .withColumn("_found", F.when(F.col(text).isNull(), none()).otherwise(F.concat(*found)))
            .drop("_digest", "_kinds"))


def redact_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every match of a rule replaced by ``mark``; columns as before."""
    return find_secrets(documents, id, text, rules).withColumn(
        text, F.when(F.size("_found") > 0, covered(F.col(text), F.col("_found"), mark)).otherwise(F.col(text))
    ).select(*documents.columns)
