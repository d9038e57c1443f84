"""Run one job: ``python -m tillwave <job> --tables DIR [--out DIR] [--show N]``.

The job reads the tables in ``--tables`` (one ``<name>.parquet`` each). Its result is
written as Parquet to ``--out`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse

from tillwave.catalog_of_jobs import JOBS
from tillwave.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillwave", description="Run a tillwave job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of input tables")
    parser.add_argument("--out", help="folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
