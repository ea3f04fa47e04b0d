"""Run one job over a tables folder and write its result as Parquet.

    python -m pollumetry pollution_report /data/tables /data/out/report
    python -m pollumetry --list
"""

from __future__ import annotations

import argparse
import sys

from pollumetry.plans.catalog import jobs
from pollumetry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pollumetry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        for name, fn in sorted(catalog.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in catalog:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"pollumetry-{args.job}")
    catalog[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
