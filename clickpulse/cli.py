"""Command line: run one task by id, or every task, and store the results.

    python -m clickpulse.cli --folder /data/raw --task-id 3 --out /shared/results
    python -m clickpulse.cli --folder /data/raw --all --out /shared/results
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickpulse.plans import tasks
from clickpulse.plans.catalog import Tables
from clickpulse.plans.params import TaskError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--folder", required=True, help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="shared folder for the result tables")
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--task-id", type=int, help="run this task")
    group.add_argument("--all", action="store_true", help="run every task of the task table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("clickpulse").getOrCreate()
    t = Tables(spark, args.folder)
    try:
        result = tasks.task_batch_run(t, args.out) if args.all else tasks.task_run(t, args.task_id, args.out)
    except TaskError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
