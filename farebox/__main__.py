"""Command line: run one job over a folder of input tables and store its result.

    python -m farebox monthly_zone_revenue /data/trips --out /data/marts/mzr
    python -m farebox --list
"""

from __future__ import annotations

import argparse
import sys

from .jobs import analytics, csv, feed, ingest, quality, raw_checks, reports, serving
from .plans.quality import QualityCheckFailed, raise_on_errors
from .sources.backfill import BackfillGapError, raise_on_gaps

# What decides, once a job's report is delivered, whether the run has failed.
VERDICTS = {"quality_report": raise_on_errors, "build_serving_models": raise_on_errors,
            "backfill_lake": raise_on_gaps}
MODULES = [serving, quality, reports, raw_checks, ingest, csv, feed, analytics]


def available_jobs() -> dict:
    """Every public job function taking (spark, root), by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") \
                    == module.__name__:
                params = list(fn.__code__.co_varnames[:fn.__code__.co_argcount])
                returns = fn.__annotations__.get("return")
                if params[:2] == ["spark", "root"] and returns == "DataFrame":
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and store or show its result."""
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--cores", default="*", help="local cores when no master is set")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    from pyspark.sql import SparkSession
    from .session import local_session
    active = SparkSession.getActiveSession()
    spark = active or local_session(args.cores)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        result.show(20, truncate=False)
    try:
        VERDICTS.get(args.job, lambda report: report)(result)
    except (BackfillGapError, QualityCheckFailed) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
