"""Personal data in texts: sure formats, and candidates judged by boosted trees.

E-mail and IP addresses, card numbers and international phone numbers follow formats that
decide by themselves.  Everything that might be a number of a person (local phone numbers, identity
and account numbers) or a disguised e-mail address is proposed by loose patterns; gradient-boosted
trees score each proposal by its format and the text around it, and a threshold calibrated on examples
selects; of proposals that overlap, the one with the best score stays.  The trees are fitted to examples made from formats, and run as column expressions.
"""

from __future__ import annotations

import functools

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import SPANS, none, spans

LOCAL = "[A-Za-z0-9._%+-]"
# The text before a match can't be part of it, so each run of characters is tried once.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
#: Usual shapes of phone, identity and account numbers, each of whole groups of digits.  They are looked for one by
#: one, also within longer runs of digits, since other numbers may stand right beside them.
SHAPES = [rf"(?<![0-9A-Za-z]){shape}(?![0-9A-Za-z])" for shape in (
    r"(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}", r"[0-9]{3}[ .-][0-9]{4}", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
    r"0[1-9](?:[ .-][0-9]{2}){4}", r"0[0-9]{2,4}[ /-][0-9]{5,8}", r"0[0-9]{2,4}[ -][0-9]{3,4}[ -][0-9]{3,4}", r"[0-9]{7,}+")]
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
DISGUISED = rf"(?<!{LOCAL}){LOCAL}++ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]++)++"
#: Words that tend to stand before numbers of persons, and before other numbers.
PERSONAL = r"(?i)\b(?:phone|tel|call|mobile|fax|contact|whatsapp|card|account|iban|ssn|passport|telefon|anruf|téléphone|teléfono)\b"
OTHER = r"(?i)\b(?:order|invoice|version|isbn|item|sku|page|build|serial|total|price|tracking|ref|artikel|article|pedido)\b"
CONTEXT, PRECISION, EXAMPLES = 30, 0.95, 6000
SCORED = f"array<struct<span: {SPANS[len('array<'):-1]}, score: double>>"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits pass the check of card numbers."""
    each = F.transform(F.filter(F.split(F.reverse(digits(found)), ""), lambda d: d != ""), lambda d: d.cast("int"))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def remainder(account: Column) -> Column:
    """The remainder by 97 of an international account number, its first four characters moved to the end."""
    plain = F.regexp_replace(account, " ", "")
    each = F.filter(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    return F.aggregate(each, F.lit(0), lambda s, c: F.when(c.rlike("[0-9]"), s * 10 + F.ascii(c) - 48).otherwise(
        s * 100 + F.ascii(c) - 55) % 97)


def sure_spans(text: Column) -> Column:
    """Matches of the formats that need no judgement."""
    return F.concat(
        spans(text, EMAIL, "email", 0, F.contains(text, F.lit("@"))),
        spans(text, IP, "ip", 1, text.rlike(IP), lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        spans(text, CARD, "card", 2, text.rlike(CARD),
              lambda m: F.when(F.length(digits(m)).between(14, 19), luhn(m)).otherwise(False)),
        spans(text, PHONE, "phone", 3, F.contains(text, F.lit("+")), lambda m: F.length(digits(m)).between(10, 15)))


def proposals(text: Column) -> Column:
    """Everything that might be personal; the spans may overlap."""
    numbers = (spans(text, pattern, "number", 4, text.rlike(pattern)) for pattern in (NUMBER, *SHAPES, IBAN))
    return F.concat(F.array_distinct(F.concat(*numbers)),
                    spans(text, DISGUISED, "disguised", 5, text.rlike(r"[\[(] ?at ?[\])]")))


def features(text: Column, span: Column) -> list[Column]:
    found = span["found"]
    from_ = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.substring(text, (from_ + 1).cast("int"), (span["start"] - from_).cast("int"))
    after = F.substring(text, (span["end"] + 1).cast("int"), 3)
    return [x.cast("double") for x in (
        F.length(digits(found)), F.length(found), F.size(F.split(found, "[^0-9]+")), found.rlike(r"^[+(]"), luhn(found),
        before.rlike(PERSONAL), before.rlike(OTHER), found.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        found.rlike(r"^(?:19|20)[0-9]{2}[-. ]?[01][0-9][-. ]?[0-3][0-9]"), span["kind"] == "disguised",
        before.rlike(r"[0-9][ ().-]{0,2}$"), after.rlike(r"^[ ().-]{0,2}[0-9]"),
        F.when(found.rlike("^[A-Z]{2}[0-9]{2}"), F.when(remainder(found) == 1, 2).otherwise(1)).otherwise(0))]


def examples(spark: SparkSession, rows: int) -> DataFrame:
    """Made-up texts with numbers and disguised addresses, and which of these are personal; the same at each call."""
    join = F.concat_ws

    def number(n: int, salt: int) -> Column:
        parts = (F.pmod(F.xxhash64("id", F.lit(salt + k)), F.lit(10 ** 9)).cast("string") for k in (0, 50))
        return F.substring(F.concat(*(F.lpad(part, 9, "0") for part in parts)), 1, n)

    personal, other, named = (F.array(*map(F.lit, words)) for words in (
        ("my phone", "call", "tel", "account", "contact", "the", "ssn", "and"), ("order", "invoice", "total", "version", "ref", "the", "isbn", "and"),
        ("my phone", "call", "tel", "account", "contact", "mobile", "ssn", "passport")))
    phone, second, identity = (join("-", number(3, k), number(n, k + 1), number(4, k + 2)) for k, n in ((1, 3), (4, 3), (7, 2)))
    spaced, local, short = join(" ", number(3, 1), number(3, 2), number(4, 3)), join("-", number(3, 1), number(4, 2)), number(2, 11)
    pairs = join(" ", F.concat(F.lit("0"), (F.pmod(F.xxhash64("id"), F.lit(9)) + 1).cast("string")), *(number(2, k) for k in range(1, 5)))
    code = join("", F.lit("0"), number(3, 1), F.lit(" "), number(7, 2))
    bank = number(18, 12)
    check = F.lpad((98 - remainder(F.concat(F.lit("DE00"), bank))).cast("string"), 2, "0")
    iban, unchecked = (join(" ", F.concat(F.lit("DE"), two), *(F.substring(bank, k, 4) for k in range(1, 18, 4))) for two in (check, number(2, 13)))
    bracketed = join("", F.lit("("), number(3, 1), F.lit(") "), number(3, 2), F.lit("-"), number(4, 3))
    disguised = join("", F.lit("ann.lee"), number(2, 1), F.lit(" (at) mail (dot) com"))
    kinds = [  # words before it, text, what is personal in it
        (personal, spaced, [spaced]), (personal, identity, [identity]), (personal, disguised, [disguised]), (personal, bracketed, [bracketed]),
        (personal, join(" ", phone, second), [phone, second]), (personal, join("", phone, F.lit(" "), number(1, 11), F.lit("pm")), [phone]),
        (personal, join(" ", phone, short), [phone]), (personal, join(" ", short, phone), [phone]), (personal, join(" ", identity, short), [identity]),
        (named, local, [local]), (named, pairs, [pairs]), (named, code, [code]), (named, number(10, 1), [number(10, 1)]),
        (named, join(" ", number(10, 1), short), [number(10, 1)]), (personal, iban, [iban]), (other, unchecked, []),
        (other, number(8, 1), []), (other, number(12, 1), []), (other, number(16, 1), []), (other, join(" ", number(8, 1), number(8, 2)), []),
        (other, join("-", F.lit("2024"), F.lit("03"), number(2, 1)), []), (other, local, []),
        (other, join(".", number(1, 1), number(4, 2), number(5, 3)), []), (other, join("-", number(3, 1), number(10, 2)), [])]
    pick = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(8)).cast("int") + 1
    every = F.array(*(F.struct(F.concat_ws(" ", F.element_at(words, pick), found, F.lit("then")).alias("text"),
                               F.array(*right).cast("array<string>").alias("personal")) for words, found, right in kinds))
    return spark.range(rows, numPartitions=1).select("id", F.element_at(every, (F.col("id") % len(kinds)).cast("int") + 1).alias("x")).select("id", "x.*")


@functools.lru_cache(maxsize=4)
def fitted(spark: SparkSession) -> tuple[list, float]:
    """The trees (nested tuples, with weights) and the least score that is personal often enough."""
    rows = examples(spark, EXAMPLES).select("*", F.explode(proposals(F.col("text"))).alias("span"))
    rows = rows.select(F.array_contains("personal", F.col("span.found")).cast("double").alias("label"), "id", array_to_vector(F.array(*features(F.col("text"), F.col("span")))).alias("features")).cache()
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(rows.filter("id % 30 < 20"))

    def branch(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        return node.split().featureIndex(), float(node.split().threshold()), branch(node.leftChild()), branch(node.rightChild())

    trees = [(weight, branch(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]
    judged = (rows.filter("id % 30 >= 20").select("label", vector_to_array("features").alias("values"))
              .select("label", score(F.col("values"), trees).alias("score"))
              .orderBy(F.desc("score")).collect())
    rows.unpersist()
    right, threshold = 0.0, float("inf")
    for n, row in enumerate(judged, 1):
        right += row["label"]
        if right / n >= PRECISION and (n == len(judged) or judged[n]["score"] < row["score"]):
            threshold = row["score"]
    return trees, max(threshold, 0.0)


def score(values: Column, trees: list) -> Column:
    """The weighted sum of the trees for an array of features."""

    def tree(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, limit, left, right = node
        return F.when(values[feature] <= limit, tree(left)).otherwise(tree(right))

    return functools.reduce(lambda a, b: a + b, (F.lit(float(w)) * tree(t) for w, t in trees))


def best_apart(scored: Column) -> Column:
    """Of scored spans that overlap, the one with the best score, or else the longest."""

    def add(kept: Column, new: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        better = (new["score"] > last["score"]) | ((new["score"] == last["score"]) & (
            new["span"]["end"] - new["span"]["start"] > last["span"]["end"] - last["span"]["start"]))
        return F.when(F.size(kept) == 0, F.array(new)).when(last["span"]["end"] <= new["span"]["start"], F.concat(kept, F.array(new))).when(
            better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new))).otherwise(kept).cast(SCORED)

    return F.transform(F.aggregate(F.array_sort(scored), F.array().cast(SCORED), add), lambda m: m["span"])


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """All personal data in every text: the input's columns and ``_found`` (see :mod:`.spans`).

    Kinds email, ip, card and phone come from their formats, number and disguised from the trees; of these, spans
    that overlap a sure one or a better one are left out.  A null or empty text has none.  Every input row gives one row.
    """
    trees, threshold = fitted(documents.sparkSession)
    body = F.col(text)
    rows = documents.withColumn("_sure", F.when(body.isNull(), none()).otherwise(sure_spans(body))).withColumn(
        "_maybe", F.when(body.isNull(), none()).otherwise(proposals(body)))
    apart = F.filter("_maybe", lambda m: ~F.exists("_sure", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    valued = F.transform(apart, lambda m: F.struct(m.alias("span"), F.array(*features(body, m)).alias("values")))
    scored = F.transform(valued, lambda m: F.struct(m["span"].alias("span"), score(m["values"], trees).alias("score")))
    chosen = best_apart(F.filter(scored, lambda m: m["score"] >= threshold))
    return rows.withColumn("_found", F.when(F.size("_maybe") == 0, F.col("_sure")).otherwise(
        F.concat("_sure", chosen))).drop("_sure", "_maybe")
