"""Runs the batch lake job.

python -m carelake SOURCE_DIR LAKE_DIR [--as-of DATE] [--file TABLE=FORMAT:PATH ...]
"""

from __future__ import annotations

import argparse
import datetime
import sys
import traceback

from carelake import config
from carelake.plans import lake
from carelake.plans.tables import DeliveredFiles
from carelake.session import build_session


def _delivered(text: str) -> tuple[str, tuple[str, str]]:
    """TABLE=FORMAT:PATH as (table, (format, path))."""
    table, _, file = text.partition("=")
    kind, _, path = file.partition(":")
    if not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not TABLE=FORMAT:PATH")
    return table, (kind, path)


def main(argv: list[str] | None = None) -> int:
    """Builds a new run of the lake and prints its log; 0 on success, 1 when the job fails."""
    parser = argparse.ArgumentParser(prog="carelake", description="Build the lake from a folder of raw tables.")
    parser.add_argument("source_dir", help="folder of the raw <table>.parquet tables")
    parser.add_argument("lake_dir", help="folder of the lake; the new run becomes its current one")
    parser.add_argument("--as-of", type=datetime.date.fromisoformat, default=config.AS_OF,
                        help="reference date for ages (default: %(default)s)")
    parser.add_argument("--file", type=_delivered, action="append", default=[], metavar="TABLE=FORMAT:PATH",
                        help="a table delivered as csv, json, nested_json or parquet instead")
    args = parser.parse_args(argv)
    try:
        spark = build_session()
        tables = DeliveredFiles(spark, dict(args.file), args.as_of, args.source_dir)
        log = lake.publish_lake(spark, tables, args.lake_dir)
        for row in log.orderBy("zone", "table").toJSON().collect():
            print(row)
    except Exception:
        traceback.print_exc()
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
