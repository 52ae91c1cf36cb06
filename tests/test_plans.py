"""Filters and column lists reach the Parquet scan."""

import contextlib
import io
import os

from tidemark.jobs import sync
from tidemark.plans.policies import STAFF_COLUMNS
from tidemark.sources.database import SourceDatabase
from tidemark.sources.scans import project_allowlist


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cursor_bounds_are_pushed_to_the_scan(spark, data_dir):
    text = plan(sync.scan_incremental(spark, os.path.join(data_dir, "sf0.001"),
                                      upper="2024-09-30 00:00:00"))
    assert "GreaterThan(created_at,2024-06-30T00:00)" in text
    assert "LessThanOrEqual(created_at,2024-09-30T00:00)" in text


def test_credentials_are_never_read(spark, data_dir):
    staff = SourceDatabase.parquet(spark, os.path.join(data_dir, "sf0.001")).table("tbl_admin")
    text = plan(project_allowlist(staff, STAFF_COLUMNS))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for secret in ("email", "password_hash", "auth_token"):
        assert secret not in schema_line


def test_allowlist_is_exact(spark, data_dir):
    import pytest

    staff = SourceDatabase.parquet(spark, os.path.join(data_dir, "sf0.001")).table("tbl_admin")
    with pytest.raises(ValueError):
        project_allowlist(staff, ["id", "FIRSTNAME"])
    assert project_allowlist(staff, STAFF_COLUMNS).columns == STAFF_COLUMNS
