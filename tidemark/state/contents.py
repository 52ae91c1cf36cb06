"""Which files a batch folder consists of.

A folder holds the Parquet files of its first write.  Whoever rewrites it (a second landing of the same
date, a compaction, an erasure) writes new files into a sub-folder and then creates
``_current-<n>.json``, which lists all files that now make up the folder.  That one small file is the whole
switch: the folder is there all the time, readers that follow the lists see either the old or the new files, and no
folder is ever renamed, which object stores can't do in one step.  A list that isn't complete yet is passed over.
Once the replaced files are gone, the folder can also be read without the lists.

Several folders switch together when their lists name one marker file that is created last.

Files that were replaced are removed only if this run wrote them; others are reported, to be removed
by whoever owns them.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import fs

_LIST = re.compile(r"^_current-(\d{8})\.json$")


@dataclass(frozen=True)
class Rewrite:
    """New files of a folder, not visible yet."""
    folder: str
    files: tuple[str, ...]
    number: int
    row_count: int
    replaced: tuple[str, ...]


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _newest(spark: SparkSession, folder: str, entries: list[fs.FileInfo]) -> tuple[int, list[str] | None]:
    """The highest number of any list, and the files of the newest valid one."""
    numbers = sorted((int(m[1]) for e in entries if (m := _LIST.match(_name(e.path)))), reverse=True)
    for number in numbers:
        try:
            found = json.loads(fs.read_text(spark, f"{folder}/_current-{number:08d}.json"))
        except ValueError:  # still being written, or left by a writer that stopped
            continue
        if found["with"] is None or fs.exists(spark, found["with"]):
            return numbers[0], found["files"]
    return (numbers[0] if numbers else 0), None


def current_files(spark: SparkSession, folder: str) -> list[fs.FileInfo]:
    """The data files that make up a folder now (not those of folders for single runs below it)."""
    folder = folder.rstrip("/")
    entries = fs.list_dir(spark, folder)
    listed = _newest(spark, folder, entries)[1]
    if listed is None:
        return [e for e in entries if not e.is_dir and not _name(e.path).startswith(("_", "."))]
    wanted = set(listed)
    parts = {name.rsplit("/", 1)[0] for name in listed if "/" in name}
    found = entries + [e for part in sorted(parts) for e in fs.list_dir(spark, f"{folder}/{part}")]
    return [e for e in found if not e.is_dir and (_name(e.path) in wanted or "/".join(e.path.split("/")[-2:]) in wanted)]


def paths_to_read(spark: SparkSession, folder: str) -> list[str]:
    """What to read for a folder: the folder itself, its current files, or those of the runs below it."""
    folder = folder.rstrip("/")
    entries = fs.list_dir(spark, folder)
    listed = _newest(spark, folder, entries)[1]
    if listed is not None:
        return [f"{folder}/{name}" for name in listed]
    runs = [e.path for e in entries if e.is_dir and _name(e.path).startswith("run_id=")]
    return [path for run in sorted(runs) for path in paths_to_read(spark, run)] or [folder]


def batch_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders of the runs below a date's folder, or the date's folder itself."""
    folder = folder.rstrip("/")
    runs = [f"{folder}/{_name(e.path)}" for e in fs.list_dir(spark, folder) if e.is_dir and _name(e.path).startswith("run_id=")]
    return sorted(runs) or [folder]


def changed_ms(spark: SparkSession, folder: str) -> int:
    """When a folder's contents were last written or rewritten."""
    return max((e.modification_time_ms for e in fs.list_dir(spark, folder)
                if _name(e.path) == "_SUCCESS" or _LIST.match(_name(e.path))), default=0)


def prepare(spark: SparkSession, folder: str, rows: DataFrame, keep: list[str] | None = None) -> Rewrite:
    """Write ``rows`` as new files of a folder, beside the current files named in ``keep`` (relative paths)."""
    folder, keep = folder.rstrip("/"), keep or []
    newest, listed = _newest(spark, folder, fs.list_dir(spark, folder))
    number = newest + 1
    old = [relative(folder, f.path) for f in current_files(spark, folder)]
    if listed is None and old:
        # Hold on to the present files before new ones appear beside them.
        _write_list(spark, folder, number, old, None)
        number += 1
    part = f"files-{number:08d}-{uuid.uuid4().hex[:8]}"
    observation = Observation(f"rewrite_{part[-8:]}")
    (rows.observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(f"{folder}/{part}"))
    fs.remember(f"{folder}/{part}")
    new = [f"{part}/{_name(f.path)}" for f in fs.data_files(spark, f"{folder}/{part}")]
    return Rewrite(folder, tuple(keep + new), number, int(observation.get.get("rows", 0)),
                   tuple(name for name in old if name not in keep))


def _write_list(spark: SparkSession, folder: str, number: int, files: list[str], marker: str | None) -> None:
    fs.create_text(spark, f"{folder}/_current-{number:08d}.json", json.dumps({"files": files, "with": marker}))


def relative(folder: str, path: str) -> str:
    """A data file's path within its folder."""
    return path.split(f"/{_name(folder)}/")[-1]


def switch(spark: SparkSession, rewrites: list[Rewrite], marker: str | None = None) -> list[str]:
    """Make the new files current, in all folders at once if there is a ``marker``.

    Fails, and changes nothing, if another writer has rewritten a folder since.  Returns the replaced
    files that an earlier run wrote and that are therefore left in place.
    """
    if len(rewrites) > 1 and marker is None:
        raise ValueError("several folders need a marker to switch together")
    for rewrite in rewrites:
        _write_list(spark, rewrite.folder, rewrite.number, list(rewrite.files), marker)
    if marker is not None:
        fs.create_text(spark, marker, "")
    left = []
    for rewrite in rewrites:
        for name in rewrite.replaced:
            if not fs.remove_own(spark, f"{rewrite.folder}/{name}"):
                left.append(f"{rewrite.folder}/{name}")
    return left
