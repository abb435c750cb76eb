"""Running tasks by id, one at a time or the whole task table.

A task's results are written with per-task partition overwrite, so running
a task again (after a failure midway, say) leaves exactly the rows of one
clean run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.plans import reports
from clickpulse.plans.catalog import Tables
from clickpulse.plans.params import TaskError, TaskParams, load_task, params_from_row, task_params
from clickpulse.sources.sinks import read_result

RUNNERS = {
    "session": (reports.session_report, reports.SESSION_TABLES),
    "page": (reports.page_conversion_report, reports.PAGE_TABLES),
    "product": (reports.area_top_products_report, reports.PRODUCT_TABLES),
    "activity": (reports.user_activity_report, reports.ACTIVITY_TABLES),
}


LOG = logging.getLogger(__name__)


def task_run(tables: Tables, task_id: int, out_dir: str, params: TaskParams | None = None) -> DataFrame:
    """Run the report a task names and return ``(task_id, result_table, row_count)`` as stored.

    Fails before writing anything when the task is unknown or invalid.
    ``params``, when the caller has decoded the task already, saves reading it again.
    """
    params = (params or load_task(tables.tasks, task_id)).require()
    runner, names = RUNNERS[params.task_type]
    runner(tables, task_id, out_dir, params=params)
    spark = tables.spark
    out = None
    for name in names:
        counted = (
            read_result(spark, out_dir, name)
            .where(F.col("task_id") == task_id)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(task_id).cast("long").alias("task_id"), F.lit(name).alias("result_table"),
                    F.col("row_count").cast("long"))
        )
        out = counted if out is None else out.unionByName(counted)
    # the counts are read once, so the returned frame does not depend on later writes
    return spark.createDataFrame(out.collect(), out.schema)


def task_batch_run(tables: Tables, out_dir: str) -> DataFrame:
    """Run every task; ``(task_id, task_type, outcome)`` with outcome ``written``, ``rejected`` or ``failed``.

    Validation is decided for all tasks in one Spark pass; the accepted tasks
    then run one after another, each as distributed jobs. A rejected task
    stores nothing and does not stop the others.
    """
    # the task table is a small control table: its decoded rows come to the driver
    checked = task_params(tables.tasks).collect()
    outcomes = []
    for row in sorted(checked, key=lambda r: r["task_id"]):
        task_id = int(row["task_id"])
        try:
            task_run(tables, task_id, out_dir, params_from_row(row))
        except TaskError:
            # a task missing parameters its report needs stores nothing and does not stop the others
            outcomes.append((task_id, row["task_type"], "rejected"))
            continue
        except Exception:
            # the outcome table names the task; its error is in the log
            LOG.exception("task %s failed", task_id)
            outcomes.append((task_id, row["task_type"], "failed"))
            continue
        outcomes.append((task_id, row["task_type"], "written"))
    return tables.spark.createDataFrame(outcomes, "task_id bigint, task_type string, outcome string")
