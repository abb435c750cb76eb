"""Task decoding, the task reports and their stored results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import sessions
from clickpulse.plans import reports, tasks
from clickpulse.plans.catalog import Tables
from clickpulse.plans.params import TaskError, load_task, task_params
from clickpulse.sources.sinks import read_result
from tests.builders import table
from tests.conftest import data_dir

# made-up task rows for the tests: one valid task per type and three invalid ones
TASKS = [
    (1, "s", None, None, None, "session", "new",
     '{"startDate": ["2026-03-03"], "endDate": ["2026-03-17"], "startAge": ["10"], "endAge": ["50"]}'),
    (2, "p", None, None, None, "page", "new",
     '{"startDate": ["2026-03-02"], "endDate": ["2026-03-20"], "targetPageFlow": ["3,3,4"]}'),
    (3, "a", None, None, None, "product", "new", '{"startDate": ["2026-03-07"], "endDate": ["2026-03-19"]}'),
    (4, "u", None, None, None, "activity", "new",
     '{"startDate": ["2026-03-16"], "endDate": ["2026-03-30"], "previousStartDate": ["2026-03-01"], '
     '"previousEndDate": ["2026-03-15"], "registStartDate": ["2026-03-01"], "registEndDate": ["2026-03-15"]}'),
    (5, "bad json", None, None, None, "page", "new", '{"startDate": ["2026-03-02"], "targetPageFlow": ["1,2'),
    (6, "no end", None, None, None, "session", "new", '{"startDate": ["2026-03-01"]}'),
    (7, "odd type", None, None, None, "report", "new", '{"startDate": ["2026-03-01"], "endDate": ["2026-03-02"]}'),
]


class TaskTables(Tables):
    def __init__(self, spark, folder, rows, actions=None):
        super().__init__(spark, folder, actions=actions)
        self._rows = rows

    @property
    def tasks(self):
        return table(self.spark, "task_info", self._rows)


@pytest.fixture(scope="module")
def tt(spark):
    return TaskTables(spark, data_dir("odd"), TASKS)


def test_task_params_decode(spark, tt):
    rows = {r.task_id: r for r in task_params(tt.tasks).collect()}
    assert rows[1].start_age == 10 and rows[1].end_date == dt.date(2026, 3, 17) and rows[1].keywords is None
    assert rows[2].target_page_flow == [3, 3, 4]
    assert rows[5].param_ok is False and rows[5].start_date is None and rows[5].target_page_flow is None
    assert rows[6].param_ok is True and rows[6].end_date is None


def test_invalid_and_unknown_tasks_are_errors(spark, tt, scratch):
    for task_id in (5, 6, 7, 999):
        with pytest.raises(TaskError):
            tasks.task_run(tt, task_id, scratch)
    assert os.listdir(scratch) == []


def test_session_report_stores_five_tables_and_reruns_cleanly(spark, tt, scratch):
    first = tasks.task_run(tt, 1, scratch).collect()
    assert {r.result_table for r in first} == set(reports.SESSION_TABLES)
    again = tasks.task_run(tt, 1, scratch).collect()
    assert sorted(first) == sorted(again)
    stats = read_result(spark, scratch, "session_aggr_stat").where("task_id = 1").drop("task_id")
    params = load_task(tt.tasks, 1)
    expected = sessions.session_stats(reports.segment_sessions(tt, params))
    assert stats.select(*expected.columns).collect() == expected.collect()
    detail = read_result(spark, scratch, "session_detail").where("task_id = 1")
    assert detail.count() == detail.select("action_seq").distinct().count() > 0
    top = read_result(spark, scratch, "top_category_session").where("task_id = 1")
    assert top.where("session_id is null or session_id = '0'").count() == 0


def test_page_report_keeps_repeated_hop(spark, tt, scratch):
    row = reports.page_conversion_report(tt, 2, scratch).first()
    hops_ = row.convert_rate.split("|")
    assert [h.split("=")[0] for h in hops_] == ["3,3", "3,4"]
    stored = read_result(spark, scratch, "page_convert_rate").where("task_id = 2").first()
    assert stored.convert_rate == row.convert_rate


def test_batch_run_rejects_bad_tasks_and_runs_the_rest(spark, tt, scratch):
    out = {r.task_id: r.outcome for r in tasks.task_batch_run(tt, scratch).collect()}
    assert out == {1: "written", 2: "written", 3: "written", 4: "written", 5: "rejected", 6: "rejected", 7: "rejected"}
    ranking = read_result(spark, scratch, "user_activity_ranking").where("task_id = 4")
    assert {r.ranking for r in ranking.select("ranking").distinct().collect()} == set(reports.RANKING_METRICS)
    area = read_result(spark, scratch, "area_top_product").where("task_id = 3")
    assert area.groupBy("area").count().where(F.col("count") > 3).count() == 0


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_one_pass_rankings_equal_the_separate_rankings(spark, sf):
    from clickpulse.plans import queries as Q

    folder = data_dir(sf)
    t = Tables(spark, folder)
    together = reports.user_rankings(t, Q.CURRENT_PERIOD, Q.PREVIOUS_PERIOD, Q.COHORT_RANGE)
    separate = {
        "visits": (Q.top_users_by_visits, "visit_count"), "spend": (Q.top_users_by_spend, "spend"),
        "visit_growth": (Q.top_visit_growth, "visit_growth"), "spend_growth": (Q.top_spend_growth, "spend_growth"),
        "new_user_actions": (Q.top_new_users_by_actions, "action_count"),
        "new_user_spend": (Q.top_new_users_by_spend, "spend"),
    }
    for name, (query, metric) in separate.items():
        got = [(r["rank"], r.user_id, r.username, r.metric) for r in
               together.where(F.col("ranking") == name).orderBy("rank").collect()]
        df = query(spark, folder)
        names = "username" in df.columns
        want = [(r["rank"], r.user_id, r.username if names else None, float(r[metric])) for r in
                df.orderBy("rank").collect()]
        assert got == want, name


def test_reports_read_a_stored_typed_log_the_same_way(spark, tt, scratch):
    from clickpulse.operators.ingest import normalize_actions_for_storage, write_actions

    log = os.path.join(scratch, "typed")
    write_actions(normalize_actions_for_storage(tt.raw("user_visit_action")), log)
    stored = TaskTables(spark, data_dir("odd"), TASKS, actions=spark.read.parquet(log))
    assert stored.actions_are_stored
    for report in (reports.session_report, reports.page_conversion_report):
        a = report(tt, 1 if report is reports.session_report else 2, os.path.join(scratch, "a")).collect()
        b = report(stored, 1 if report is reports.session_report else 2, os.path.join(scratch, "b")).collect()
        assert a == b
    assert spark.read.parquet(os.path.join(scratch, "a", "session_detail")).count() == \
        spark.read.parquet(os.path.join(scratch, "b", "session_detail")).count()


def test_sample_budget(spark, tt, scratch):
    base = '{"startDate": ["2026-03-03"], "endDate": ["2026-03-17"]%s}'
    rows = [(n, "s", None, None, None, "session", "new", base % extra) for n, extra in enumerate([
        "", ', "extractSessionNumber": ["300"]', ', "extractSessionNumber": ["0"]', ', "extractSessionNumber": ["few"]'])]
    tables = TaskTables(spark, data_dir("odd"), rows)
    for bad in (2, 3):
        with pytest.raises(TaskError):
            reports.session_report_sample_budget(tables, bad, scratch)
    for bad in (-5, "1.5", 0):
        with pytest.raises(TaskError):
            reports.session_report_sample_budget(tables, 0, scratch, bad)
    assert os.listdir(scratch) == []
    row = reports.session_report_sample_budget(tables, 1, scratch).first()
    sample = read_result(spark, scratch, "session_random_extract")
    assert row.sample_budget == 300 and 0 < row.sampled_sessions <= 300
    assert sample.select("session_id").distinct().count() == row.sampled_sessions
    again = reports.session_report_sample_budget(tables, 1, scratch, 600).first()
    assert again.sampled_sessions > row.sampled_sessions and again.session_count == row.session_count
