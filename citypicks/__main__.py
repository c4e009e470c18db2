"""Command line: run a refresh cycle or any job over a folder of input tables.

    python -m citypicks refresh INPUT LAKE [--instant 2026-01-06T10:00:00Z] [--seed 42] [--extracts DIR] [--keep-versions N]
    python -m citypicks job NAME INPUT OUTPUT [--instant ...] [--seed ...]

``job`` writes the job's rows as Parquet to OUTPUT (which must not exist).
Submit with spark-submit on a cluster; without a master a local session is used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from citypicks.plans import cycle, jobs


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("citypicks").config("spark.sql.adaptive.enabled", "true")
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    return builder.getOrCreate()


def _job(name: str):
    fn = getattr(jobs, name, None) or getattr(cycle, name, None)
    if fn is None or name.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown job {name!r}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citypicks")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="run one refresh cycle into a lake")
    ref.add_argument("input")
    ref.add_argument("lake")
    ref.add_argument("--extracts", help="folder where fresh survey and map extracts arrive (default: INPUT)")
    ref.add_argument("--keep-versions", type=int, help="remove older versions that this run wrote")
    one = sub.add_parser("job", help="run one job and write its rows as Parquet")
    one.add_argument("name")
    one.add_argument("input")
    one.add_argument("output")
    for p in (ref, one):
        p.add_argument("--instant", help="UTC moment to compute for (refresh: now; job: a fixed one)")
        p.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "refresh":
        report = cycle.run_cycle(spark, args.input, args.lake, args.instant, args.seed, args.extracts, args.keep_versions)
        print(f"published={report.published} rows={report.rows} lake={report.lake_root}")
        return 0
    fn = _job(args.name)
    params = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("instant", args.instant or jobs.DEFAULT_INSTANT), ("seed", args.seed)) if k in params}
    fn(spark, args.input, **kwargs).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
