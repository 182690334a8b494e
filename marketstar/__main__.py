"""Run one job from the command line.

    python -m marketstar monthly_revenue /data/marketplace
    python -m marketstar orders_by_customer_state /data/marketplace --out /data/reports/by_state

Without ``--out`` the first rows are shown; with it the result is written as
Parquet.  Jobs are the public functions of :mod:`marketstar.jobs`.
"""

from __future__ import annotations

import argparse
import inspect

from marketstar import jobs
from marketstar.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the raw tables and the landing listing")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
