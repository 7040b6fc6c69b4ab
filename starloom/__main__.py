"""Command-line runner.

    python -m starloom list
    python -m starloom run JOB --tables DIR [--show N] [--out PATH]

``run`` computes a named job over the raw tables in DIR (one
``<table>.parquet`` each) and either shows the first rows or writes the
result as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import sys

from starloom.queries.registry import JOBS
from starloom.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the raw tables")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    run.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0

    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
