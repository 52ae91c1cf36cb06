"""Reports over the staff activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import micros_between
from tidemark.operators.ordering import one_row_per_id


def field_changes(activity: DataFrame) -> DataFrame:
    """Edits per entity type and changed field, from the JSON details of update actions.

    Details that are null or not JSON are counted under a null field; JSON
    objects without a string member ``field`` are not edits and are skipped.
    """
    rows = one_row_per_id(activity).where(
        F.col("action").startswith("update_") | (F.col("action") == "adjust_payment"))
    parsed = F.try_parse_json(F.col("detail"))
    field_value = F.try_variant_get(parsed, "$.field", "variant")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    has_field = is_object & (F.schema_of_variant(field_value) == "STRING")
    old = F.try_variant_get(parsed, "$.old", "variant")
    new = F.try_variant_get(parsed, "$.new", "variant")
    old_text, new_text = F.to_json(old), F.to_json(new)
    changed = old.isNotNull() & new.isNotNull() & (old_text != new_text)
    tagged = rows.select(
        "entity_type", "entity_id",
        F.when(parsed.isNull(), F.lit("unparsed")).when(has_field, F.lit("edit")).alias("_kind"),
        F.when(has_field, F.try_variant_get(parsed, "$.field", "string")).alias("field"),
        F.when(has_field, changed).alias("_changed"))
    return (tagged.where(F.col("_kind").isNotNull())
            .groupBy("entity_type", "field")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.sum(F.coalesce(F.col("_changed"), F.lit(False)).cast("long")).alias("changed"),
                 F.count_distinct("entity_id").alias("entities")))


def sessions(activity: DataFrame, gap_minutes: int = 30, chunk: str = "1 hour") -> DataFrame:
    """Each admin's activity split into sessions at gaps longer than ``gap_minutes``.

    One admin (the sync's service account) may write a large share of the
    log, so rows are not windowed per admin.  They are windowed per admin and
    time chunk; the first row of a chunk takes its predecessor from a small
    per-(admin, chunk) summary, and so does the carried session start.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = (one_row_per_id(activity)
            .where(F.col("created_at").isNotNull() & F.col("admin_id").isNotNull())
            .select("admin_id", "action", "created_at",
                    F.window("created_at", chunk).start.alias("_chunk")))
    in_chunk = Window.partitionBy("admin_id", "_chunk").orderBy("created_at")
    per_admin_chunks = Window.partitionBy("admin_id").orderBy("_chunk")
    summary = (rows.groupBy("admin_id", "_chunk")
               .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
               .withColumn("_before", F.lag("_last").over(per_admin_chunks)))
    flagged = (rows.join(summary.select("admin_id", "_chunk", "_before"), ["admin_id", "_chunk"])
               .withColumn("_prev", F.coalesce(F.lag("created_at").over(in_chunk), F.col("_before")))
               .withColumn("_starts", F.col("_prev").isNull()
                           | (micros_between(F.col("_prev"), F.col("created_at")) > gap)))
    # Latest session start up to each row: within the chunk, else carried from earlier chunks.
    running = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn(
        "_local_start", F.max(F.when(F.col("_starts"), F.col("created_at"))).over(running))
    starts = (flagged.where("_starts").groupBy("admin_id", "_chunk")
              .agg(F.max("created_at").alias("_chunk_start")))
    carried = (summary.select("admin_id", "_chunk").join(starts, ["admin_id", "_chunk"], "left")
               .withColumn("_carried", F.max("_chunk_start").over(
                   per_admin_chunks.rowsBetween(Window.unboundedPreceding, -1)))
               .select("admin_id", "_chunk", "_carried"))
    assigned = (local.join(carried, ["admin_id", "_chunk"])
                .withColumn("session_start", F.coalesce("_local_start", "_carried")))
    return (assigned.groupBy("admin_id", "session_start")
            .agg(F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct("action").alias("distinct_actions")))


def sliding_counts(activity: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
                   ) -> DataFrame:
    """Rows per organisation in clock-aligned sliding windows."""
    rows = one_row_per_id(activity).where(F.col("created_at").isNotNull())
    return (rows.groupBy("organization_id", F.window("created_at", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("organization_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events"))


def top_admins_by_month(activity: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most active admins of each month (ties by admin id)."""
    rows = (one_row_per_id(activity)
            .where(F.col("created_at").isNotNull() & F.col("admin_id").isNotNull()))
    counts = rows.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "admin_id") \
        .agg(F.count(F.lit(1)).alias("events"))
    ranked = Window.partitionBy("month").orderBy(F.desc("events"), F.asc("admin_id"))
    return (counts.withColumn("rank", F.row_number().over(ranked).cast("int"))
            .where(F.col("rank") <= top).select("month", "rank", "admin_id", "events"))


def hot_entities(activity: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` entities by logged actions, with their admins and time span.

    Counts are aggregated per entity first; only then are the top rows taken,
    each task keeping its own best ``top`` before the final merge.
    """
    rows = one_row_per_id(activity).where(F.col("entity_id").isNotNull())
    stats = rows.groupBy("entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("admin_id").alias("admins"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    best = stats.orderBy(F.desc("events"), F.asc("entity_type"), F.asc("entity_id")).limit(top)
    ranked = Window.orderBy(F.desc("events"), F.asc("entity_type"), F.asc("entity_id"))
    return best.select(F.row_number().over(ranked).cast("int").alias("rank"), "entity_type",
                       "entity_id", "events", "admins", "first_seen", "last_seen")


def daily_distinct_sketches(activity: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per day: rows and mergeable HyperLogLog sketches of admins and entities.

    The sketches can be stored and unioned later (weeks, months) without
    rereading the log.  Small sets are kept exactly by the sketch (list
    mode), large ones with a relative error of about 1.04 / 2^(lg_config_k/2).
    """
    rows = activity.where(F.col("created_at").isNotNull())
    entity = F.when(F.col("entity_id").isNotNull(),
                    F.concat_ws(":", F.col("entity_type"), F.col("entity_id").cast("string")))
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.col("admin_id"), lg_config_k).alias("admin_sketch"),
        F.hll_sketch_agg(entity, lg_config_k).alias("entity_sketch"))


def approx_distinct_daily(activity: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Rows and estimated distinct admins and entities per day."""
    return daily_distinct_sketches(activity, lg_config_k).select(
        "day", "rows", F.hll_sketch_estimate("admin_sketch").alias("admins"),
        F.hll_sketch_estimate("entity_sketch").alias("entities"))


def heavy_entities(activity: DataFrame, share: float = 0.005) -> DataFrame:
    """Entities receiving at least ``share`` of all logged actions with an entity.

    Counts are exact (per-entity partial aggregation in every task, so a hot
    entity is reduced before the shuffle); the total is the sum of those
    counts, taken by a scalar subquery over the same aggregation, whose
    shuffle Spark shares with the main query, so the log is read once.
    """
    rows = activity.where(F.col("entity_id").isNotNull())
    counts = rows.groupBy("entity_type", "entity_id").agg(F.count(F.lit(1)).alias("events"))
    total = counts.agg(F.sum("events").alias("n"))
    return counts.where(F.col("events") >= F.lit(share) * total.scalar())


def stratified_sample(activity: DataFrame, fraction: float, seed: int,
                      by: str = "action", fractions: dict[str, float] | None = None
                      ) -> DataFrame:
    """Keep each distinct row independently with its stratum's probability.

    The draw is a hash of the seed and the row's id, so the sample does not
    depend on partitioning or task retries and is repeatable.
    """
    rows = one_row_per_id(activity)
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)).cast("double")
            / float(1 << 53))
    if fractions:
        rate = F.coalesce(F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv])[
            F.col(by)], F.lit(fraction))
    else:
        rate = F.lit(fraction)
    return rows.where(draw < rate)
