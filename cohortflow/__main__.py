"""Run a named job: ``python -m cohortflow JOB DATA_DIR [--show N] [--save TABLE]``.

Without ``--save`` the first rows are printed; with it the result is written
as a catalog table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortflow.jobs import JOBS
from cohortflow.sources.catalog import save_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="catalog table to write the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cohortflow-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.save:
        save_table(df, args.save)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
