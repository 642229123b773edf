"""Run one job over a loan book and write its result.

    spark-submit --py-files loanpool.zip -m loanpool run screen_he_pool \\
        --book s3a://bucket/book/2026-05 --out s3a://bucket/out/he_screening --as-of 2026-05-06

    python -m loanpool list

The job is any public function of :mod:`loanpool.jobs`; its result is written
as Parquet (or CSV with a header) under ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from loanpool import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanpool", description="Run a loan-pool job on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--book", required=True, help="folder holding the extracts")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(),
                     help="run date (YYYY-MM-DD) for jobs that measure history (default: today)")
    run.add_argument("--list", help="supplied sale list (CSV with a header, or Parquet) for the *_for_list jobs")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--mode", choices=("errorifexists", "append"), default="errorifexists",
                     help="what to do when --out already exists (default: stop)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from loanpool.session import build_session
    spark = build_session(app_name=f"loanpool-{args.job}")
    fn = getattr(jobs, args.job)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if "as_of" in params:
        kwargs["as_of"] = args.as_of
    if "list_path" in params:
        if not args.list:
            parser.error(f"{args.job} needs --list")
        kwargs["list_path"] = args.list
    result = fn(spark, args.book, **kwargs)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
