"""Command line: run one job over a warehouse folder and save its result.

    python -m quoteyard <job> <source_root> <output_path> [--master local[8]]

``<source_root>`` holds the source tables as ``<table>.parquet``; the result
is written as Parquet to ``<output_path>``. ``python -m quoteyard --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from quoteyard import jobs
from quoteyard.session import build_session


def job_names() -> list[str]:
    return sorted(
        n
        for n in dir(jobs)
        if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quoteyard")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_root", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_root or not args.output_path:
        parser.error("usage: quoteyard <job> <source_root> <output_path>")
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.source_root).write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
