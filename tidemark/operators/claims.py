"""Claim status reporting from the status log, and organisation roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import ntz, seconds_between
from tidemark.operators.ordering import latest_by, next_and_position, one_row_per_id


def _timed_rows(status_log: DataFrame) -> DataFrame:
    return one_row_per_id(status_log.where(F.col("created_at").isNotNull()))


def status_history(status_log: DataFrame) -> DataFrame:
    """Type-2 history: one row per status interval of each claim.

    Intervals are ordered by time then id and touch without gaps.  The
    ordering runs per claim and day, so a claim with a very long log does not
    end up in a single task.
    """
    rows = next_and_position(_timed_rows(status_log), "claim_id", "created_at", "id")
    return rows.select(
        "claim_id",
        F.col("_position").alias("version"),
        F.col("to_status_id").alias("status_id"),
        F.col("created_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_status(status_log: DataFrame, as_of=None) -> DataFrame:
    """Each claim's latest log row (greatest time, then id): ``claim_id, status_id, since``.

    ``max_by`` is a mergeable aggregate, so each task reduces its rows per
    claim before the shuffle; repeated rows cannot change the result.
    """
    rows = status_log.where(F.col("created_at").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("created_at") <= ntz(as_of))
    order = ["created_at", "id"]
    return rows.groupBy("claim_id").agg(
        latest_by(order, F.col("to_status_id")).alias("status_id"),
        latest_by(order, F.col("created_at")).alias("since"))


def current_status_check(claims: DataFrame, status_log: DataFrame) -> DataFrame:
    """Each claim's status from its log next to the status held on the claim row."""
    latest = latest_status(status_log)
    return (claims.select(F.col("id").alias("claim_id"), "claimstatus_id")
            .join(latest, "claim_id", "left")
            .select("claim_id", F.col("status_id").alias("log_status"),
                    F.col("claimstatus_id").alias("claim_status"),
                    F.col("since").alias("changed_at"),
                    F.coalesce(F.col("status_id") == F.col("claimstatus_id"), F.lit(False))
                    .alias("agrees")))


def status_asof(status_log: DataFrame, statuses: DataFrame, as_of) -> DataFrame:
    """Every claim's status as it stood at ``as_of``, with the status name."""
    names = statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    return (latest_status(status_log, as_of).join(names, "status_id", "left")
            .select("claim_id", "status_id", "status_name", "since"))


def status_durations(status_log: DataFrame) -> DataFrame:
    """Closed intervals per status: count, total and mean whole seconds."""
    rows = next_and_position(_timed_rows(status_log), "claim_id", "created_at", "id")
    closed = rows.where(F.col("_next").isNotNull()).withColumn(
        "_secs", seconds_between(F.col("created_at"), F.col("_next")))
    return (closed.groupBy(F.col("to_status_id").alias("status_id"))
            .agg(F.count(F.lit(1)).alias("intervals"), F.sum("_secs").alias("total_seconds"))
            .withColumn("mean_seconds", F.col("total_seconds") / F.col("intervals")))


def transition_counts(status_log: DataFrame) -> DataFrame:
    """Recorded (from, to) status pairs: distinct log ids and distinct claims."""
    rows = one_row_per_id(status_log.select("id", "claim_id", "from_status_id", "to_status_id"))
    return rows.groupBy("from_status_id", "to_status_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("claim_id").alias("claims"))


def organization_closure(organizations: DataFrame) -> DataFrame:
    """``(organization_id, ancestor_id, distance)`` for every organisation and ancestor.

    Each step doubles the distance covered: known ancestors are extended by
    the ancestor twice as far up as in the step before, so a hierarchy of any
    depth takes few steps.  A path longer than the number of organisations
    runs in a cycle, which is an error.  A parent id that names no
    organisation makes the organisation a root.
    """
    orgs = organizations.select(F.col("id").alias("organization_id"), "parent_id").dropDuplicates(["organization_id"])
    known = orgs.select(F.col("organization_id").alias("parent_id"))
    jump = (orgs.join(known, "parent_id", "left_semi")
            .select(F.col("organization_id").alias("_from"), F.col("parent_id").alias("_to"))).checkpoint()
    closure = orgs.select("organization_id", F.col("organization_id").alias("ancestor_id"),
                          F.lit(0).alias("distance"))
    total, reach = orgs.count(), 1
    while not jump.isEmpty():
        if reach > total:
            raise ValueError("the organisation hierarchy has a cycle")
        further = closure.join(jump, F.col("ancestor_id") == F.col("_from")).select(
            "organization_id", F.col("_to").alias("ancestor_id"), (F.col("distance") + reach).alias("distance"))
        closure = closure.unionByName(further).checkpoint()
        again = jump.select(F.col("_from").alias("_to"), F.col("_to").alias("_end"))
        jump = jump.join(again, "_to").select("_from", F.col("_end").alias("_to")).checkpoint()
        reach *= 2
    return closure


def hierarchy_rollup(organizations: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim counts and amounts per organisation, including all its descendants."""
    closure = organization_closure(organizations)
    own = claims.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("_claims"), F.sum("amount_claimed").alias("_amount"))
    depth = closure.groupBy("organization_id").agg(
        F.max("distance").cast("int").alias("depth"),
        F.max_by("ancestor_id", "distance").alias("root_id"))
    rolled = (closure.join(own, "organization_id", "left")
              .groupBy(F.col("ancestor_id").alias("organization_id"))
              .agg(F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("total_claims"),
                   F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(22,2)")
                   .alias("total_claimed")))
    return (depth.join(own.select("organization_id", "_claims"), "organization_id", "left")
            .join(rolled, "organization_id")
            .select("organization_id", "depth", "root_id",
                    F.coalesce(F.col("_claims"), F.lit(0)).cast("bigint").alias("own_claims"),
                    "total_claims", "total_claimed"))


def amount_quantiles(claims: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Claims and approximate claimed-amount quantiles per accident type.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1 / ``accuracy`` of the group's rows) and merges partial summaries across
    tasks, so a large group is never gathered in one place.
    """
    approx = F.percentile_approx(F.col("amount_claimed").cast("double"), list(quantiles), accuracy)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return (claims.groupBy("accidenttype_id")
            .agg(F.count(F.lit(1)).alias("claims"), approx.alias("_q"))
            .select("accidenttype_id", "claims",
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]))
