"""Run one job by name and store its result: ``python -m stakegrid JOB FOLDER OUTPUT``.

JOB is any job of ``stakegrid.plans`` that takes ``(spark, folder)``, for
example ``build_master``, ``format_panel`` or ``consolidate_panels``; the
result is written as Parquet to OUTPUT.
"""

from __future__ import annotations

import argparse
import inspect

from stakegrid.plans import enrich_jobs, matching_jobs, panel_jobs, progress_jobs, register_jobs, reply_jobs
from stakegrid.session import build_session

MODULES = (reply_jobs, register_jobs, progress_jobs, panel_jobs, matching_jobs, enrich_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stakegrid", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    find_job(args.job)(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
