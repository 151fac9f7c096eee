"""Run one job from the command line.

    python -m tastegrid <job> <data_dir> [--out PATH] [--show N] [--master URL]

The job's result is written as Parquet to ``--out`` when given, otherwise its
first rows are printed.  ``python -m tastegrid --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from tastegrid.plans import data_jobs, jobs, place_jobs, taste_jobs
from tastegrid.session import build_session
from tastegrid.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every job function of the form (spark, data_dir), by name."""
    found = {}
    for module in (jobs, data_jobs, taste_jobs, place_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse arguments and run one job."""
    parser = argparse.ArgumentParser(prog="python -m tastegrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from --list and the folder of raw tables")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
