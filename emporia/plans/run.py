"""Run one job and save its result, for spark-submit.

    spark-submit --py-files emporia.zip -m emporia.plans.run category_revenue /data/shop /data/out/category_revenue

The job reads the shop's tables from SOURCE and its result is written to
OUTPUT as Parquet (or CSV with --format csv), replacing earlier output there.
"""

from __future__ import annotations

import argparse
import inspect

from emporia.plans import jobs
from emporia.session import build_session
from emporia.sources.stages import write_stage

JOBS = sorted(name for name, obj in vars(jobs).items()
              if inspect.isfunction(obj) and obj.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one emporia job and save its result.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source", help="folder holding the shop's tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = build_session(f"emporia-{args.job}")
    result = getattr(jobs, args.job)(spark, args.source)
    parent, name = args.output.rstrip("/").rsplit("/", 1) if "/" in args.output.rstrip("/") else (".", args.output)
    write_stage(result, parent, name, format=args.format)


if __name__ == "__main__":
    main()
