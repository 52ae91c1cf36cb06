"""Places of regular expression matches in texts, with column functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: bigint, end: bigint, rank: int, kind: string, found: string>>"


#: Long lists are worked on in parts of this size: a step copies what its part holds so far, not the whole list.
PART = 256


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed once however often the function refers to it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def in_parts(items: Column) -> Column:
    """An array cut into arrays of at most PART items."""

    def cut(held: Column) -> Column:
        count = F.ceil(F.size(held) / PART).cast("int")
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
                                             lambda k: F.slice(held, k * PART + 1, PART))).otherwise(F.slice(F.array(held), 1, 0))

    return once(items, cut)


def none() -> Column:
    return F.array().cast(SPANS)


def spans(text: Column, pattern: str, kind: str, rank: int, where: Column | None = None,
          keep: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of a Java pattern: start and end in code points, and the match.

    ``where`` says in which texts to look; ``keep`` drops matches.  A match starts after all the
    pieces between matches, and all matches, before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece).cast("bigint"))

    def add(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + F.length(row["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rank).alias("rank"),
                        F.lit(kind).alias("kind"), row["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span).cast(SPANS)).alias("spans"))

    # The piece after the last match has no match beside it and is left out.
    rows = F.filter(F.zip_with(pieces, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("found"))),
                    lambda row: row["found"].isNotNull())
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none().alias("spans"))

    def placed(parts: Column) -> Column:
        """Each part was counted from its own beginning."""
        starts = F.aggregate(parts, F.array(F.lit(0).cast("bigint")),
                             lambda sums, part: F.concat(sums, F.array(F.element_at(sums, -1) + part["at"])))
        moved = F.zip_with(parts, starts, lambda part, before: F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + before).alias("start"), (s["end"] + before).alias("end"), s["rank"].alias("rank"),
            s["kind"].alias("kind"), s["found"].alias("found"))))
        # There is one start more than parts.
        return F.flatten(F.filter(moved, lambda part: part.isNotNull())).cast(SPANS)

    every = once(F.transform(in_parts(rows), lambda part: F.aggregate(part, start, add)), placed)
    if keep is not None:
        every = F.filter(every, lambda span: keep(span["found"]))
    return every if where is None else F.when(where, every).otherwise(none())


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, by start and then rank, joined by commas."""
    return F.array_join(F.transform(
        F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def of_kinds(found: Column, kinds: Sequence[str]) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(*kinds))


def covered(text: Column, found: Column, mark: str) -> Column:
    """The text with ``mark`` in place of each span; overlapping spans get one mark."""

    def cover(before: Column, part: Column, body: Column) -> Column:
        """Cover the spans of one part in its piece of the text, ``body``, which begins at ``before``."""

        def add(state: Column, span: Column) -> Column:
            piece = F.substring(body, (state["at"] - before).cast("int") + 1, (span["start"] - state["at"]).cast("int"))
            return F.when(span["start"] < state["at"], F.struct(
                F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))).otherwise(F.struct(
                    span["end"].alias("at"), F.concat(state["done"], piece, F.lit(mark)).alias("done")))

        return F.aggregate(part, F.struct(before.alias("at"), F.lit("").alias("done")), add)

    def add_part(state: Column, part: Column) -> Column:
        length = F.greatest(F.element_at(part, -1)["start"] - state["at"], F.lit(0)).cast("int")
        body = F.array(F.substring(text, state["at"].cast("int") + 1, length))  # as an array, it is cut out once
        new = F.transform(body, lambda piece: cover(state["at"], part, piece))
        return once(F.element_at(new, 1), lambda n: F.struct(
            n["at"].alias("at"), F.concat(state["done"], F.array(n["done"])).alias("done")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("done"))
    return F.aggregate(in_parts(F.array_sort(found)), start, add_part, lambda state: F.concat(
        F.array_join(state["done"], ""), F.substring(text, state["at"].cast("int") + 1, F.length(text))))
