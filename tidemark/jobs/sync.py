"""Sync jobs: scans, landing, loads, watermarks and whole runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import ntz, whole_seconds
from tidemark.jobs.common import (AFTER_ALL_VERSIONS, LOGS, STATE_AS_OF, T1, T2, T3, policies,
                                  source, table)
from tidemark.plans.extract import extract_tables, run_id_for
from tidemark.plans.policies import STAFF_COLUMNS, TableSpec, read_policies, write_policies
from tidemark.plans.sync import SyncLayout, sync_database as run_sync
from tidemark.session import new_work_dir
from tidemark.sinks.landing import land_batch, stamp_run as add_lineage
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources import scans
from tidemark.sources.landed import read_landed_range
from tidemark.state.contents import paths_to_read
from tidemark.state.watermarks import WatermarkStore, latest_watermarks


# -- scans --------------------------------------------------------------------

def scan_full(spark: SparkSession, root: str, table_name: str = "tbl_payments",
              split_column: str = "id", num_splits: int = 8) -> DataFrame:
    """Every row and column of a mutable table, exactly as stored."""
    return scans.scan_full(source(spark, root), table_name, split_column, num_splits)


PAYMENTS_AS_STORED_SQL = "SELECT * FROM tbl_payments"


def scan_incremental(spark: SparkSession, root: str, mark: str = T1,
                     upper: str | None = None) -> DataFrame:
    """Status-log rows created after ``mark`` (and up to ``upper`` when given)."""
    return scans.scan_incremental(table(spark, root, "tbl_claim_status_log"), mark, upper)


STATUS_LOG_AFTER_T1_SQL = f"""
SELECT * FROM tbl_claim_status_log WHERE created_at > TIMESTAMP '{T1}'
"""


def scan_bootstrap(spark: SparkSession, root: str, stored_watermark: str | None = None,
                   upper: str | None = None) -> DataFrame:
    """The activity log's whole history, as read on a first run."""
    return scans.scan_bootstrap(table(spark, root, "tbl_activity_log"), stored_watermark, upper)


ACTIVITY_LOG_WHOLE_SQL = "SELECT * FROM tbl_activity_log"


def project_allowlist(spark: SparkSession, root: str,
                      columns: tuple[str, ...] = ("id", "organization_id", "city", "created_at")
                      ) -> DataFrame:
    """Only approved customer columns, pruned at the source read."""
    return scans.project_allowlist(table(spark, root, "tbl_customer"), list(columns))


CUSTOMER_APPROVED_COLUMNS_SQL = "SELECT id, organization_id, city, created_at FROM tbl_customer"


def order_log_batch(spark: SparkSession, root: str, mark: str | None = T1) -> DataFrame:
    """A payment-log delta sorted oldest first by its cursor (nulls first on bootstrap)."""
    delta = scans.log_delta(table(spark, root, "tbl_payment_log"), "created_at", mark)
    return delta.orderBy(F.col("created_at").asc_nulls_first())


PAYMENT_LOG_AFTER_T1_SQL = f"""
SELECT * FROM tbl_payment_log WHERE created_at > TIMESTAMP '{T1}' ORDER BY created_at
"""


# -- landing ------------------------------------------------------------------

LANDING_RUNS = ("2024-06-30 08:00:00", "2024-06-30 20:00:00", "2024-07-01 08:00:00")


def land_snapshot(spark: SparkSession, root: str, runs: tuple[str, ...] = LANDING_RUNS,
                  landing_root: str | None = None) -> DataFrame:
    """Land the policy table at each run time and read the table's landing folder back.

    A second landing on the same date replaces the first, so each source row
    appears once per landing date.
    """
    landing_root = landing_root or new_work_dir(spark, "land_snapshot")
    policy = table(spark, root, "tbl_policy")
    for run in runs:
        land_batch(policy, landing_root, "tbl_policy", run)
    return read_landed_range(spark, f"{landing_root}/raw/tbl_policy", runs[0], runs[-1])


POLICY_LANDED_TWICE_SQL = """
SELECT p.*, DATE '2024-06-30' AS ingest_date FROM tbl_policy p
UNION ALL
SELECT p.*, DATE '2024-07-01' AS ingest_date FROM tbl_policy p
"""

STAMP_RUN_TS = "2024-06-30 08:15:30.654321"
STAMP_LANDING_ROOT = "lake/sync"


def stamp_run(spark: SparkSession, root: str, run_ts: str = STAMP_RUN_TS,
              landing_root: str = STAMP_LANDING_ROOT) -> DataFrame:
    """Claims with the run's lineage columns added."""
    claims = table(spark, root, "tbl_claim").select("id", "claimstatus_id", "amount_claimed",
                                                     "created_at")
    return add_lineage(claims, run_ts, "tbl_claim", landing_root)


CLAIMS_WITH_LINEAGE_SQL = f"""
SELECT id, claimstatus_id, amount_claimed, created_at,
       TIMESTAMP '2024-06-30 08:15:30' AS sync_run_ts,
       DATE '2024-06-30' AS ingest_date,
       'tbl_claim' AS source_table,
       '{STAMP_LANDING_ROOT}/raw/tbl_claim/ingest_date=2024-06-30' AS landed_path
FROM tbl_claim
"""


# -- watermarks ---------------------------------------------------------------

LOOKUP_AS_OF = "2024-03-31 00:00:00"


def watermark_lookup(spark: SparkSession, root: str, as_of: str = LOOKUP_AS_OF) -> DataFrame:
    """Each log's stored watermark as of a time, with its status."""
    return latest_watermarks(table(spark, root, "sync_watermarks"), LOGS, as_of).drop("seq")


def _watermark_sql(as_of: str) -> str:
    return f"""
WITH logs(table_name) AS (VALUES ('tbl_activity_log'), ('tbl_claim_status_log'), ('tbl_payment_log')),
latest AS (
  SELECT table_name, arg_max(watermark, seq) AS raw, max(seq) AS seq
  FROM sync_watermarks WHERE written_at <= TIMESTAMP '{as_of}'
  GROUP BY table_name),
cleaned AS (
  SELECT l.table_name, raw, seq, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS t
  FROM logs l LEFT JOIN latest USING (table_name))
SELECT table_name, raw, seq,
  CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS watermark,
  CASE WHEN raw IS NULL OR t = '' THEN 'none'
       WHEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            AND regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN 'ok' ELSE 'invalid' END AS status
FROM cleaned"""


STORED_WATERMARKS_SQL = (
    "SELECT table_name, raw, watermark, status FROM (" + _watermark_sql(LOOKUP_AS_OF) + ")")


def _log_deltas(spark: SparkSession, root: str, run_ts: str) -> DataFrame:
    """Row counts of each log's delta for a run at ``run_ts`` (one scan per log)."""
    versions = table(spark, root, "sync_watermarks")
    stored = {row["table_name"]: {"raw": row["raw"]}
              for row in latest_watermarks(versions, LOGS, run_ts).collect()}
    counts = []
    for log in LOGS:
        mark = WatermarkStore.mark_of(stored[log])
        delta = scans.log_delta(table(spark, root, log), "created_at", mark, run_ts)
        counts.append(delta.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(log).alias("table_name"), "row_count"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def skip_empty_deltas(spark: SparkSession, root: str, run_ts: str = STATE_AS_OF) -> DataFrame:
    """The logs that have new rows for a run at ``run_ts``, with their delta sizes."""
    return _log_deltas(spark, root, run_ts).where(F.col("row_count") > 0)


def _delta_counts_sql(run_ts: str) -> str:
    parts = []
    for log in LOGS:
        parts.append(f"""
SELECT '{log}' AS table_name, count(*) AS row_count FROM {log}, marks
WHERE marks.table_name = '{log}' AND (
  (marks.watermark IS NULL AND (created_at IS NULL OR created_at <= TIMESTAMP '{run_ts}'))
  OR (marks.watermark IS NOT NULL AND created_at > marks.watermark
      AND created_at <= TIMESTAMP '{run_ts}'))""")
    return (f"WITH marks AS ({_watermark_sql(run_ts)})\n"
            + "\nUNION ALL\n".join(parts))


NONEMPTY_DELTAS_SQL = (
    f"SELECT * FROM ({_delta_counts_sql(STATE_AS_OF)}) WHERE row_count > 0")


def watermark_advance(spark: SparkSession, root: str, run_ts: str = AFTER_ALL_VERSIONS,
                      work_root: str | None = None) -> DataFrame:
    """Sync the three logs at ``run_ts`` and return the watermark versions it recorded."""
    layout = SyncLayout(work_root or new_work_dir(spark, "watermark_advance"))
    specs = [TableSpec(log, "incremental") for log in LOGS]
    run_sync(spark, source(spark, root), specs, layout, run_ts,
             table(spark, root, "sync_watermarks"))
    return WatermarkStore(spark, layout.watermarks).versions().select(
        "table_name", "watermark", "seq")


ADVANCED_WATERMARKS_SQL = f"""
WITH marks AS ({_watermark_sql(AFTER_ALL_VERSIONS)}),
counts AS ({_delta_counts_sql(AFTER_ALL_VERSIONS)})
SELECT c.table_name, '{AFTER_ALL_VERSIONS}' AS watermark, coalesce(m.seq, 0) + 1 AS seq
FROM counts c JOIN marks m USING (table_name) WHERE c.row_count > 0
"""


# -- loads and whole runs -------------------------------------------------------

AUDIT_RUN_ID = "audit-run-1"


def row_count_audit(spark: SparkSession, root: str, run_id: str = AUDIT_RUN_ID,
                    mark: str = T1, work_root: str | None = None) -> DataFrame:
    """Land customers and claims whole and the activity delta after ``mark``, then
    append the written row counts to the audit table and return this run's rows."""
    work = work_root or new_work_dir(spark, "row_count_audit")
    batches = [
        land_batch(table(spark, root, "tbl_customer"), work, "tbl_customer", T2),
        land_batch(table(spark, root, "tbl_claim"), work, "tbl_claim", T2),
        land_batch(scans.scan_incremental(table(spark, root, "tbl_activity_log"), mark),
                   work, "tbl_activity_log", T2, run_id_for(T2)),
    ]
    counts = spark.createDataFrame(
        [(run_id, b.table, b.row_count) for b in batches],
        "run_id string, table_name string, row_count bigint")
    audit = f"{work}/state/audit"
    counts.coalesce(1).write.mode("append").parquet(audit)
    return spark.read.parquet(audit).where(F.col("run_id") == run_id)


ROW_COUNTS_SQL = f"""
SELECT '{AUDIT_RUN_ID}' AS run_id, 'tbl_customer' AS table_name, count(*) AS row_count FROM tbl_customer
UNION ALL SELECT '{AUDIT_RUN_ID}', 'tbl_claim', count(*) FROM tbl_claim
UNION ALL SELECT '{AUDIT_RUN_ID}', 'tbl_activity_log', count(*) FROM tbl_activity_log
  WHERE created_at > TIMESTAMP '{T1}'
"""


def load_append(spark: SparkSession, root: str, t1: str = T1,
                work_root: str | None = None) -> DataFrame:
    """Append two overlapping activity deltas to an empty target, duplicates kept."""
    from datetime import timedelta

    work = work_root or new_work_dir(spark, "load_append")
    log = table(spark, root, "tbl_activity_log")
    six_hours_later = whole_seconds(t1) + timedelta(hours=6)
    warehouse = Warehouse(spark, f"{work}/warehouse")
    # Rows without a creation time belong to a first run, not to a delta with bounds.
    first = land_batch(log.where(F.col("created_at") <= ntz(six_hours_later)), work,
                       "tbl_activity_log", t1, "a")
    second = land_batch(scans.scan_incremental(log, t1), work, "tbl_activity_log", t1, "b")
    warehouse.append("tbl_activity_log", spark.read.parquet(first.path), "a")
    warehouse.append("tbl_activity_log", spark.read.parquet(second.path), "b")
    return warehouse.read("tbl_activity_log")


OVERLAPPING_APPENDS_SQL = f"""
SELECT * FROM tbl_activity_log
WHERE created_at <= TIMESTAMP '{T1}' + INTERVAL 6 HOUR
UNION ALL
SELECT * FROM tbl_activity_log WHERE created_at > TIMESTAMP '{T1}'
"""


def sync_database(spark: SparkSession, root: str, run_ts: str = AFTER_ALL_VERSIONS,
                  work_root: str | None = None) -> DataFrame:
    """One whole sync of the database; returns the run's manifest."""
    layout = SyncLayout(work_root or new_work_dir(spark, "sync_database"))
    return run_sync(spark, source(spark, root), policies(), layout, run_ts,
                    table(spark, root, "sync_watermarks"))


def extract_landing(spark: SparkSession, root: str, run_ts: str = AFTER_ALL_VERSIONS,
                    work_root: str | None = None) -> DataFrame:
    """Land every table by its policy without loading; returns the stored manifest."""
    layout = SyncLayout(work_root or new_work_dir(spark, "extract_landing"))
    store = WatermarkStore(spark, layout.watermarks, table(spark, root, "sync_watermarks"))
    stored = store.marks(LOGS, as_of=whole_seconds(run_ts))
    entries = extract_tables(source(spark, root), policies(), layout.landing, run_ts, stored)
    manifests = layout.manifest_store(spark)
    manifests.save(entries, run_id_for(run_ts))
    return manifests.run(run_id_for(run_ts)).select("table_name", "incremental", "row_count",
                                                    "path")


def full_refresh_table(spark: SparkSession, root: str, run_ts: str = T1,
                       work_root: str | None = None) -> DataFrame:
    """Land the claim table and replace its warehouse target; returns the target."""
    layout = SyncLayout(work_root or new_work_dir(spark, "full_refresh_table"))
    run_sync(spark, source(spark, root), [TableSpec("tbl_claim")], layout, run_ts)
    return layout.warehouse(spark).read("tbl_claim")


CLAIMS_AS_STORED_SQL = "SELECT * FROM tbl_claim"


def staff_allowlist_sync(spark: SparkSession, root: str, run_ts: str = T1,
                         work_root: str | None = None) -> DataFrame:
    """Sync the staff table with its approved columns only; returns the target."""
    layout = SyncLayout(work_root or new_work_dir(spark, "staff_allowlist_sync"))
    spec = TableSpec("tbl_admin", "allowlist", tuple(STAFF_COLUMNS))
    run_sync(spark, source(spark, root), [spec], layout, run_ts)
    return layout.warehouse(spark).read("tbl_admin")


STAFF_APPROVED_COLUMNS_SQL = ("SELECT id, organization_id, firstName, lastName, role, permission, "
                              "isActive, created_at, last_login FROM tbl_admin")


def incremental_log_sync(spark: SparkSession, root: str, runs: tuple[str, ...] = (T1, T2),
                         work_root: str | None = None) -> DataFrame:
    """Sync the activity log at each run time from empty state; returns the target."""
    layout = SyncLayout(work_root or new_work_dir(spark, "incremental_log_sync"))
    spec = TableSpec("tbl_activity_log", "incremental")
    for run in runs:
        run_sync(spark, source(spark, root), [spec], layout, run)
    return layout.warehouse(spark).read("tbl_activity_log")


ACTIVITY_SYNCED_TO_T2_SQL = f"""
SELECT * FROM tbl_activity_log WHERE created_at IS NULL OR created_at <= TIMESTAMP '{T2}'
"""


def manifest_history(spark: SparkSession, root: str, runs: tuple[str, ...] = (T1, T2, T3),
                     work_root: str | None = None) -> DataFrame:
    """Sync the logs and the claim table at each run time; returns all stored manifests."""
    layout = SyncLayout(work_root or new_work_dir(spark, "manifest_history"))
    specs = [TableSpec("tbl_claim")] + [TableSpec(log, "incremental") for log in LOGS]
    for run in runs:
        run_sync(spark, source(spark, root), specs, layout, run)
    return layout.manifest_store(spark).read().select("run_ts", "table_name", "row_count")


def _manifest_history_sql() -> str:
    bounds = [(None, T1), (T1, T2), (T2, T3)]
    parts = []
    for low, high in bounds:
        parts.append(f"SELECT TIMESTAMP '{high}' AS run_ts, 'tbl_claim' AS table_name, "
                     f"count(*) AS row_count FROM tbl_claim")
        for log in LOGS:
            where = (f"created_at IS NULL OR created_at <= TIMESTAMP '{high}'" if low is None else
                     f"created_at > TIMESTAMP '{low}' AND created_at <= TIMESTAMP '{high}'")
            parts.append(f"SELECT * FROM (SELECT TIMESTAMP '{high}' AS run_ts, '{log}' AS "
                         f"table_name, count(*) AS row_count FROM {log} WHERE {where}) "
                         f"WHERE row_count > 0")
    return "\nUNION ALL\n".join(parts)


ROWS_PER_RUN_SQL = _manifest_history_sql()


def changed_since(spark: SparkSession, root: str, since: str = T1) -> DataFrame:
    """Policies inserted or updated after ``since``, from their creation and update times."""
    policy = table(spark, root, "tbl_policy")
    t = ntz(since)
    return (policy.where((F.col("created_at") > t) | (F.col("updated_at") > t))
            .select("id",
                    F.when(F.col("created_at") > t, F.lit("insert")).otherwise(F.lit("update"))
                    .alias("change"),
                    "updated_at"))


POLICIES_CHANGED_SQL = f"""
SELECT id, CASE WHEN created_at > TIMESTAMP '{T1}' THEN 'insert' ELSE 'update' END AS change,
       updated_at
FROM tbl_policy
WHERE created_at > TIMESTAMP '{T1}' OR updated_at > TIMESTAMP '{T1}'
"""


def upsert_log_by_id(spark: SparkSession, root: str, t1: str = T1,
                     work_root: str | None = None) -> DataFrame:
    """Apply two overlapping payment-log deltas, the second twice, inserting only new ids."""
    from datetime import timedelta

    warehouse = Warehouse(spark, f"{work_root or new_work_dir(spark, 'upsert_log_by_id')}/warehouse")
    log = table(spark, root, "tbl_payment_log")
    first = scans.log_delta(log, "created_at", None, whole_seconds(t1) + timedelta(hours=6))
    second = scans.scan_incremental(log, t1)
    warehouse.insert_new_keys("tbl_payment_log", first, "a")
    warehouse.insert_new_keys("tbl_payment_log", second, "b")
    warehouse.insert_new_keys("tbl_payment_log", second, "b_again")
    return warehouse.read("tbl_payment_log")


PAYMENT_LOG_ONE_ROW_PER_ID_SQL = "SELECT DISTINCT * FROM tbl_payment_log"


PUBLISH_RUNS = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")


def publish_sql_tables(spark: SparkSession, root: str, runs: tuple[str, ...] = PUBLISH_RUNS,
                       database: str = "analytics", work_root: str | None = None) -> DataFrame:
    """Sync all tables at each run time and describe what SQL users then see under the published names."""
    layout = SyncLayout(work_root or new_work_dir(spark, "publish_sql_tables"), database)
    for run in runs:
        run_sync(spark, source(spark, root), policies(), layout, run)
    found = None
    for spec in policies():
        published = spark.table(f"{database}.{spec.name}")
        row = published.agg(F.count("*").alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count",
            F.array(*map(F.lit, published.columns)).alias("columns"))
        found = row if found is None else found.unionByName(row)
    return found


def _published_sql(until: str = PUBLISH_RUNS[-1]) -> str:
    def row(name: str, columns: str, where: str = "") -> str:
        return f"SELECT '{name}' AS table_name, count(*) AS row_count, {columns} AS columns FROM {name}{where}"

    def own(name: str) -> str:
        return f"(SELECT list(column_name ORDER BY column_index) FROM duckdb_columns() WHERE table_name = '{name}')"

    logs = f" WHERE created_at IS NULL OR created_at <= TIMESTAMP '{until}'"
    return "\nUNION ALL\n".join(
        row(s.name, str(s.columns and list(s.columns)) if s.columns else own(s.name), logs if s.incremental else "")
        for s in policies())


PUBLISHED_TABLES_SQL = _published_sql()


LOCAL_RUNS = ("2023-07-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00", "2025-01-01 00:00:00")
SOURCE_TZ = "Africa/Nairobi"


def sync_logs_source_tz(spark: SparkSession, root: str, runs: tuple[str, ...] = LOCAL_RUNS, source_tz: str = SOURCE_TZ,
                        work_root: str | None = None) -> DataFrame:
    """Sync the logs of a source that stores local times; returns the size and newest local time of each delta."""
    layout = SyncLayout(work_root or new_work_dir(spark, "sync_logs_source_tz"))
    for run in runs:
        run_sync(spark, source(spark, root), [TableSpec(log, "incremental", source_tz=source_tz) for log in LOGS], layout, run)
    found = spark.createDataFrame([], "run_ts timestamp_ntz, table_name string, row_count bigint, newest timestamp_ntz")
    for entry in layout.manifest_store(spark).read().collect():  # one small row for each delta
        delta = spark.read.parquet(*paths_to_read(spark, entry["path"]))
        found = found.unionByName(delta.agg(F.max("created_at").alias("newest")).select(
            ntz(entry["run_ts"]).alias("run_ts"), F.lit(entry["table_name"]).alias("table_name"),
            F.lit(entry["row_count"]).cast("bigint").alias("row_count"), "newest"))
    return found


# Nairobi is three hours ahead of UTC all year.
LOCAL_DELTAS_SQL = "\nUNION ALL\n".join(f"""
SELECT TIMESTAMP '{run}' AS run_ts, '{log}' AS table_name, count(*) AS row_count, max(created_at) AS newest FROM {log}
WHERE {f"created_at > TIMESTAMP '{before}' + INTERVAL 3 HOUR AND" if before else "created_at IS NULL OR"}
      created_at <= TIMESTAMP '{run}' + INTERVAL 3 HOUR
HAVING count(*) > 0""" for before, run in zip((None, *LOCAL_RUNS), LOCAL_RUNS) for log in LOGS)


#: What the policy file holds where none is given.
STORED_POLICIES = (TableSpec("tbl_claim"),
                   TableSpec("tbl_customer", "allowlist", ("id", "organization_id", "city", "created_at")),
                   TableSpec("tbl_admin", "allowlist", tuple(STAFF_COLUMNS)),
                   TableSpec("tbl_payment_log", "incremental"))


def sync_from_policy_file(spark: SparkSession, root: str, policy_file: str | None = None, run_ts: str = STATE_AS_OF,
                          work_root: str | None = None) -> DataFrame:
    """Sync the tables that a stored policy file lists and describe the targets.

    Every entry is checked against the source first; one fault stops the run before anything is landed.
    """
    layout = SyncLayout(work_root or new_work_dir(spark, "sync_from_policy_file"))
    if policy_file is None:
        policy_file = f"{layout.root}/policies.json"
        write_policies(spark, policy_file, list(STORED_POLICIES))
    specs = read_policies(spark, policy_file, source(spark, root))
    run_sync(spark, source(spark, root), specs, layout, run_ts)
    warehouse, found = layout.warehouse(spark), None
    for position, spec in enumerate(specs, 1):
        if not warehouse.exists(spec.name):  # a log without rows lands nothing
            continue
        target = warehouse.read(spec.name)
        row = target.agg(F.count("*").alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), F.lit(position).alias("position"), F.lit(spec.mode).alias("mode"),
            F.array(*map(F.lit, target.columns)).alias("columns"), "row_count")
        found = row if found is None else found.unionByName(row)
    return found if found is not None else spark.createDataFrame(
        [], "table_name string, position int, mode string, columns array<string>, row_count bigint")


POLICY_TARGETS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{s.name}' AS table_name, {position} AS position, '{s.mode}' AS mode,
       {list(s.columns) if s.columns else
        f"(SELECT list(column_name ORDER BY column_index) FROM duckdb_columns() WHERE table_name = '{s.name}')"} AS columns,
       count(*) AS row_count
FROM {s.name}{f" WHERE created_at IS NULL OR created_at <= TIMESTAMP '{STATE_AS_OF}'" if s.incremental else ""}"""
                                           for position, s in enumerate(STORED_POLICIES, 1))
