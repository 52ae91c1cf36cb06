"""Extraction: read every table by its policy and land it."""

from __future__ import annotations

from tidemark.functions.times import whole_seconds
from tidemark.functions.watermarks import parse_watermark_text
from tidemark.plans.policies import TableSpec
from tidemark.sinks.landing import land_batch
from tidemark.sources.database import SourceDatabase
from tidemark.sources.scans import log_delta, project_allowlist, scan_full
from tidemark.state.manifests import ManifestEntry


def run_id_for(run_ts) -> str:
    """The run id of a run time; a rerun at the same time lands in the same folders."""
    return whole_seconds(run_ts).strftime("%Y%m%dT%H%M%S")


def batch_id_for(mark) -> str:
    """Append-batch id of a log delta, keyed by the watermark it starts from.

    A retried run starts from the same stored watermark, so its delta
    replaces the batch an interrupted attempt may have appended.
    """
    return "from_start" if mark is None else f"from_{mark:%Y%m%d%H%M%S}"


def read_by_policy(source: SourceDatabase, spec: TableSpec, mark=None, upper=None):
    if spec.mode == "full":
        return scan_full(source, spec.name, spec.split_column, spec.num_splits)
    table = source.table(spec.name, spec.split_column, spec.num_splits)
    if spec.mode == "allowlist":
        return project_allowlist(table, list(spec.columns))
    return log_delta(table, spec.cursor, mark, upper, spec.source_tz)


def extract_table(source: SourceDatabase, spec: TableSpec, landing_root: str, run,
                  run_id: str, stored: dict[str, dict] | None = None, bounded: bool = True):
    """Land one table by its policy; returns ``(batch, mark)``, or ``None`` for an empty delta.

    An empty delta is detected from the row count observed while writing; the
    folder just written for it is removed again, so it leaves no file behind.
    """
    from tidemark import fs

    mark = None
    if spec.incremental:
        mark = parse_watermark_text((stored or {}).get(spec.name, {}).get("raw"))
        df = read_by_policy(source, spec, mark, run if bounded else None)
        batch = land_batch(df, landing_root, spec.name, run, run_id, sort_within=spec.cursor)
        if batch.row_count == 0:
            fs.remove_own(source.spark, batch.path)
            return None
        return batch, mark
    return land_batch(read_by_policy(source, spec), landing_root, spec.name, run), mark


def extract_tables(source: SourceDatabase, specs: list[TableSpec], landing_root: str,
                   run_ts, stored: dict[str, dict] | None = None, run_id: str | None = None,
                   bounded: bool = True, parallel: int = 1) -> list[ManifestEntry]:
    """Land every table of ``specs`` and return the run's manifest entries, in spec order.

    ``stored`` maps each log to its stored watermark text (``raw``).  A log
    whose delta is empty lands nothing and gets no entry.  With ``bounded``
    a delta stops at ``run_ts``, so rows committed during the run are read
    by the next run instead of twice.  Tables are landed in order and the
    first failure stops the run, leaving later tables untouched.  ``parallel``
    lands several at once where that guarantee isn't needed; a failure then
    cancels the tables not yet started.  No entry of a failed run is returned,
    so nothing of it gets loaded.
    """
    from concurrent.futures import ThreadPoolExecutor

    run = whole_seconds(run_ts)
    run_id = run_id or run_id_for(run)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(extract_table, source, spec, landing_root, run, run_id, stored,
                               bounded) for spec in specs]
        try:
            results = [future.result() for future in futures]
        except BaseException:
            for future in futures:
                future.cancel()
            raise
    entries: list[ManifestEntry] = []
    for spec, result in zip(specs, results):
        if result is None:
            continue
        batch, mark = result
        entries.append(ManifestEntry(
            run_id=run_id, run_ts=run, position=len(entries) + 1, table_name=spec.name,
            mode=spec.mode, path=batch.path, incremental=spec.incremental,
            batch_id=batch_id_for(mark) if spec.incremental else None, mark=mark,
            row_count=batch.row_count))
    return entries
