"""Small file-system operations through Hadoop's FileSystem API.

Spark reads and writes the data; these helpers only inspect folders, move
finished output into place and remove what a job made itself.  They work on
any Hadoop-compatible URI (local, HDFS, object stores).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    is_dir: bool
    length: int
    modification_time_ms: int


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries directly below ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [FileInfo(str(s.getPath().toString()), bool(s.isDirectory()), int(s.getLen()),
                     int(s.getModificationTime()))
            for s in fs.listStatus(hpath)]


def modification_time(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def uri_path(spark: SparkSession, path: str) -> str:
    """The URL-encoded path part of ``path`` once qualified, without scheme or host.

    Spark reports the files it reads (``_metadata.file_path``) as encoded
    URIs; comparing on this part matches them with folders given in any
    form (relative, without scheme, or fully qualified).
    """
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().getRawPath()).rstrip("/")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (one listing call, not one per path)."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, recursive))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Visible data files directly in ``path`` (names not starting with _ or .)."""
    return [f for f in list_dir(spark, path)
            if not f.is_dir and not f.path.rsplit("/", 1)[-1].startswith(("_", "."))]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a marker), replacing any existing one."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def plain(path: str) -> str:
    """A path without scheme and host."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


#: Folders that this process has written.
_own: set[str] = set()


def remember(folder: str) -> None:
    """Note that this run wrote all that is in ``folder`` now."""
    _own.add(plain(folder))


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder if this run wrote it; tells whether it did."""
    own = plain(path)
    if own not in _own and own.rsplit("/", 1)[0] not in _own:
        return False
    return delete(spark, path, recursive=True)
