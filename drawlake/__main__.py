"""Command line: run one job on a folder of source tables.

    python -m drawlake kpi_summary --source /data/sources --show 20
    python -m drawlake zone_performance --source /data/sources --output /data/reports/zones
    spark-submit --py-files drawlake.zip drawlake/__main__.py full_refresh_run \
        --source s3a://bucket/sources --warehouse s3a://bucket/warehouse

Without ``--output`` the result is printed; with it, the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from drawlake.jobs import analytics, ingest, layers, merges
from drawlake.session import build_session
from drawlake.streaming import jobs as streams

MODULES = (layers, analytics, merges, ingest, streams)


def available_jobs() -> dict:
    """Public job functions of (spark, source_dir, ...) by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="drawlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--source", required=True, help="folder of <table>.parquet sources")
    parser.add_argument("--warehouse", help="where layer tables are written")
    parser.add_argument("--run-time", help="run instant for audit columns (ISO 8601)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session("drawlake-" + args.job)
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.warehouse and "warehouse" in params:
        kwargs["warehouse"] = args.warehouse
    if args.run_time and "run_time" in params:
        kwargs["run_time"] = args.run_time
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
