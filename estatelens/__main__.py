"""Run one job from the command line.

    python -m estatelens JOB DATA_DIR [--out PATH] [--show N] [--master URL]

Runs ``JOB`` (any public job function of the ``plans``, ``streaming`` or
``workflow`` modules, for example ``rank_states_by_median_price``) over the
tables in ``DATA_DIR``; writes the result as Parquet to ``--out`` and/or
prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from estatelens import workflow
from estatelens.plans import changefeed, deliveries, ensemble, ingest, market, modeling, places, reports
from estatelens.session import build_session
from estatelens.streaming import changes as change_streams
from estatelens.streaming import feed as feed_streams

JOB_MODULES = [reports, places, ingest, changefeed, deliveries, market, modeling, ensemble, change_streams, feed_streams, workflow]
# Functions with a job-like signature that return stream sources, not results.
NOT_JOBS = {"change_stream", "feed_line_stream"}


def available_jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) and returning a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in NOT_JOBS or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation in (
                    "DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m estatelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here (the folder must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master URL; the session default when omitted")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
