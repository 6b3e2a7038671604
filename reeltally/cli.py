"""Command line: list the jobs, run one over a folder of raw inputs, or refresh an output folder from CSV exports.

    python -m reeltally refresh --catalog films.csv --credits credits.csv --index cpi.csv --output /data/movies
    python -m reeltally query "SELECT * FROM bar_revenue_by_director" --folder /data/movies
    python -m reeltally list
    python -m reeltally run bar_revenue_by_director --input /data/dump --show 20
    python -m reeltally run curated_movies --input /data/dump --output /data/out/curated

On a cluster, ship the package and call this module through spark-submit, for
example ``spark-submit --py-files reeltally.zip reeltally/cli.py run ...``;
the session then takes its master and settings from spark-submit.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SUFFIXES = ("_job", "_values")


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by its short name (``bar_top_movies`` for ``bar_top_movies_job``)."""
    from reeltally.plans import column_jobs, jobs, outputs
    from reeltally.streaming import refresh_stream

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (jobs, column_jobs, outputs, refresh_stream):
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and name.endswith(_SUFFIXES):
                short = next(name[: -len(s)] for s in _SUFFIXES if name.endswith(s))
                found.setdefault(short, value)
    found["curated_movies"] = jobs.curated_rows
    found["served_movies"] = jobs.served_rows
    return dict(sorted(found.items()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description="Film revenue curation and reporting on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", help="job name, see 'list'")
    run.add_argument("--input", required=True, help="folder holding the raw input tables")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"), help="output format")
    run.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    run.add_argument("--export-folder", help="folder for the one-file CSV export, for jobs that write one")
    refresh = commands.add_parser("refresh", help="curate movies from CSV exports into a folder")
    for name in ("catalog", "credits", "index"):
        refresh.add_argument(f"--{name}", required=True, help=f"CSV file or folder of the {name}")
    refresh.add_argument("--output", required=True, help="folder for the served table and the export; replaced if it exists")
    query = commands.add_parser("query", help="query the dashboard views over a refreshed folder")
    query.add_argument("sql", help="the query; its tables are the dashboard views")
    query.add_argument("--folder", required=True, help="output folder of an earlier refresh")
    query.add_argument("--show", type=int, default=20, help="rows to show")
    for command in (run, refresh, query):
        command.add_argument("--master", help="Spark master, when not started by spark-submit")
    return parser


def _refresh_or_query(args: argparse.Namespace) -> int:
    from reeltally.plans.csv_refresh import open_views, refresh_from_csv
    from reeltally.session import build_session

    spark = build_session(args.master)
    if args.command == "refresh":
        refresh_from_csv(spark, args.catalog, args.credits, args.index, args.output)
    else:
        open_views(spark, args.folder)
        spark.sql(args.sql).show(args.show, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command in ("refresh", "query"):
        return _refresh_or_query(args)
    registry = available_jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'reeltally list'", file=sys.stderr)
        return 2
    from reeltally.session import build_session

    spark = build_session(args.master)
    options = {"export_folder": args.export_folder} if args.export_folder else {}
    result = registry[args.job](spark, args.input, **options)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
