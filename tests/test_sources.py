"""Round trips through the supported formats and the result sinks."""

import os

from pyspark.sql import functions as F

from clickpulse.operators import categories, sessions
from clickpulse.plans.catalog import Tables
from clickpulse.sources import catalog_scan, json_source, read_result, result_sink, sql_over_views
from clickpulse.sources.tables import RAW_SCHEMAS
from tests.compare import rows_of
from tests.conftest import data_dir


def test_json_lines_give_the_same_jobs_as_parquet(spark, scratch):
    parquet = Tables(spark, data_dir("odd"))
    for name in ("user_visit_action", "user_base_info"):
        parquet.raw(name).write.json(os.path.join(scratch, f"{name}.json"))
    as_json = Tables(spark, scratch, fmt="json")
    assert rows_of(sessions.session_summary(as_json.actions)) == rows_of(sessions.session_summary(parquet.actions))
    assert rows_of(as_json.registrations) == rows_of(parquet.registrations)
    direct = json_source(spark, os.path.join(scratch, "user_base_info.json"), RAW_SCHEMAS["user_base_info"])
    assert direct.count() == parquet.raw("user_base_info").count()


def test_result_sink_replaces_only_the_task(spark, scratch):
    metrics = categories.category_metrics(Tables(spark, data_dir("odd")).actions)
    result_sink(metrics, scratch, "m", 1)
    result_sink(metrics.limit(3), scratch, "m", 2)
    result_sink(metrics.limit(5), scratch, "m", 1)
    counts = {r.task_id: r["count"] for r in read_result(spark, scratch, "m").groupBy("task_id").count().collect()}
    assert counts == {1: 5, 2: 3}
    result_sink(metrics.where(F.lit(False)), scratch, "m", 1)
    assert read_result(spark, scratch, "m").where("task_id = 1").count() == 0


def test_sql_over_views_and_catalog_scan(spark):
    acts = Tables(spark, data_dir("odd")).actions
    out = sql_over_views(spark, "SELECT count(DISTINCT session_id) AS n FROM a WHERE session_id IS NOT NULL", a=acts)
    assert out.first().n == sessions.session_summary(acts).count()
    assert catalog_scan(spark, "a").count() == acts.count()
