"""Run one named job: ``python -m wharf JOB BASE_DIR [--environment NAME] [--out PATH] [--show N]``.

Reads the tables below BASE_DIR, runs the job on Spark and either writes the
result as Parquet to PATH or prints the first N rows.  Jobs about a single
environment take its name from ``--environment``.  ``python -m wharf
--list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from wharf.catalog import JOBS
from wharf.session import local_session


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wharf")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--environment")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(arguments)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    chosen = {"environment": args.environment} if args.environment else {}
    if chosen and "environment" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} does not take an environment")
    spark = local_session()
    df = JOBS[args.job](spark, args.base_dir, **chosen)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
