"""Run a named job: ``python -m tessera run NAME --tables DIR [--output PATH]``.

``python -m tessera list`` prints the job names.  With ``--output`` the result
is written as Parquet to a location that must not exist yet; otherwise its
first rows are shown.
"""

from __future__ import annotations

import argparse

from tessera.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    run.add_argument("--master", default=None, help="Spark master when not submitted")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.name not in registry:
        parser.error(f"unknown job {args.name!r}; see 'python -m tessera list'")

    from pyspark.sql import SparkSession

    from tessera.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = registry[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
