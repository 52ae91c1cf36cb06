"""Command line: run one sync of a database.

    python -m tidemark sync --source /data/ops-export --root s3a://lake/sync \\
        --run-ts "2025-01-01 02:00:00" --full tbl_customer tbl_claim \\
        --incremental tbl_activity_log --allowlist tbl_admin=id,organization_id,role

For a JDBC source pass ``--jdbc-url`` (and ``--jdbc-user``; the password is
read from the ``TIDEMARK_JDBC_PASSWORD`` environment variable) instead of
``--source``.  The run's manifest is printed when it finishes.
"""

from __future__ import annotations

import argparse
import os
import sys
from datetime import datetime, timezone

from tidemark.plans.policies import database_policies, read_policies
from tidemark.plans.sync import SyncLayout, sync_database
from tidemark.session import build_session
from tidemark.sources.database import SourceDatabase


def _parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    sync = commands.add_parser("sync", help="land every table by its policy and load the targets")
    sync.add_argument("--source", help="folder of <table>.parquet files")
    sync.add_argument("--jdbc-url", help="JDBC URL of the source database")
    sync.add_argument("--jdbc-user")
    sync.add_argument("--root", required=True, help="landing, warehouse and state root")
    sync.add_argument("--run-ts", help="run time (UTC, whole seconds); default: now")
    sync.add_argument("--full", nargs="*", default=[], help="tables copied whole")
    sync.add_argument("--incremental", nargs="*", default=[], help="append-only logs")
    sync.add_argument("--allowlist", nargs="*", default=[],
                      help="table=col1,col2,... tables copied with approved columns only")
    sync.add_argument("--policies", help="JSON file of table policies, instead of the three lists above")
    sync.add_argument("--splits", type=int, default=None, help="JDBC key-range splits per table")
    sync.add_argument("--parallel", type=int, default=1, help="tables landed at once; 1 stops at the first failure")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = _parse(sys.argv[1:] if argv is None else argv)
    spark = build_session("tidemark-sync")
    if args.jdbc_url:
        properties = {"user": args.jdbc_user or "",
                      "password": os.environ.get("TIDEMARK_JDBC_PASSWORD", "")}
        source = SourceDatabase.jdbc(spark, args.jdbc_url, properties)
    elif args.source:
        source = SourceDatabase.parquet(spark, args.source)
    else:
        raise SystemExit("give --source or --jdbc-url")
    if args.policies:
        if args.full or args.incremental or args.allowlist:
            raise SystemExit("give --policies or lists of tables, not both")
        specs = read_policies(spark, args.policies, source)
    else:
        allowlisted = {}
        for item in args.allowlist:
            name, _, columns = item.partition("=")
            allowlisted[name] = [c for c in columns.split(",") if c]
        specs = database_policies(args.full, args.incremental, allowlisted)
    if args.splits:
        from dataclasses import replace

        specs = [replace(spec, num_splits=args.splits) for spec in specs]
    run_ts = args.run_ts or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    manifest = sync_database(spark, source, specs, SyncLayout(args.root), run_ts,
                             parallel=args.parallel)
    manifest.show(len(specs), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
