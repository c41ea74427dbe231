"""Command line: run the jobs with ``python -m roadwatch`` or ``spark-submit``.

    python -m roadwatch pipeline --json <folder of JSON files> --out <folder> [--lines]
    python -m roadwatch analyse --feed <Parquet feed table> --out <folder>
    python -m roadwatch ingest --landing <folder with landing_files*.parquet> --out <folder>
    python -m roadwatch report <name> --data <folder of input tables> [--rows N]

The session comes from the environment (``spark-submit`` settings or a
local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roadwatch.plans import jobs, landing, reports
from roadwatch.session import configure_session
from roadwatch.streaming import reports as stream_reports


def _report_functions() -> dict:
    found = {}
    for module in (reports, stream_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadwatch", description="Road-offence analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pipeline", help="clean landed JSON files and run both analyses")
    p.add_argument("--json", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--lines", action="store_true", help="the files are JSON Lines")
    a = sub.add_parser("analyse", help="clean a Parquet feed table and run both analyses")
    a.add_argument("--feed", required=True)
    a.add_argument("--out", required=True)
    i = sub.add_parser("ingest", help="ingest new landing files incrementally")
    i.add_argument("--landing", required=True)
    i.add_argument("--out", required=True)
    r = sub.add_parser("report", help="run one named report over a folder of input tables")
    r.add_argument("name", choices=sorted(_report_functions()))
    r.add_argument("--data", required=True)
    r.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = configure_session(SparkSession.builder.appName("roadwatch").getOrCreate())
    if args.command == "pipeline":
        jobs.run_pipeline(spark, args.json, args.out, multi_line=not args.lines).show(truncate=False)
    elif args.command == "analyse":
        jobs.run_full_analysis(spark, spark.read.parquet(args.feed), args.out).show(truncate=False)
    elif args.command == "ingest":
        landing.run_incremental_ingest(landing.landing_table_stream(spark, args.landing)(), args.out)
    else:
        _report_functions()[args.name](spark, args.data).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
