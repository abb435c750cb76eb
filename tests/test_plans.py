"""Physical plan properties and independence from the shuffle partition count."""

import pytest

from clickpulse.operators import ingest, skew
from clickpulse.operators.sampling import largest_quota, sample_sessions
from clickpulse.plans import queries as Q
from clickpulse.plans.catalog import Tables
from tests.builders import actions
from tests.compare import rows_of
from tests.conftest import data_dir

LAZY = [
    "session_summary", "session_with_users", "session_filter", "session_stats", "hourly_quota", "session_sample",
    "top_categories", "top_sessions_per_category", "order_pay_id_lines", "page_transitions", "page_conversion",
    "page_pair_rates", "page_conversion_by_day", "area_product_clicks", "clicks_with_product",
    "area_top_products_daily", "broadcast_user_join", "salted_user_join", "skew_split_join", "period_delta",
    "top_new_users_by_spend", "cohort_first_week_summary", "top_search_keywords", "distinct_users_per_area_day",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_products_or_row_python(spark, name):
    plan = plan_of(getattr(Q, name)(spark, data_dir("odd")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_day_filter_and_columns_reach_the_scan(spark):
    acts = Tables(spark, data_dir("odd")).actions_in("2026-03-03", "2026-03-17")
    plan = plan_of(acts.select("session_id", "page_id"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-03), LessThanOrEqual(date,2026-03-17)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "search_keyword" not in scan and "order_category_ids" not in scan


@pytest.mark.parametrize("name", ["top_sessions_per_category", "order_pay_id_lines", "salted_category_click_counts",
                                  "distinct_sessions_per_category_approx", "cohort_first_week_actions"])
def test_row_filters_reach_the_scan(spark, name):
    logs = ("/user_visit_action.parquet", "/user_action_log.parquet")
    plan = plan_of(getattr(Q, name)(spark, data_dir("odd")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and any(log in line for log in logs)]
    assert scans and all("PushedFilters: []" not in line for line in scans)


@pytest.mark.parametrize("query", ["order_pay_id_lines"])
def test_the_log_is_read_once(spark, query):
    assert plan_of(getattr(Q, query)(spark, data_dir("odd"))).count("FileScan parquet") == 1


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(Q.top_sessions_per_category(spark, data_dir("odd")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["session_summary", "category_metrics", "page_pair_rates", "area_product_clicks",
                                  "session_sample", "top_sessions_per_category", "period_delta", "hot_keys"])
def test_results_do_not_depend_on_partition_count(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(getattr(Q, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(getattr(Q, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_copies_of_a_salted_dimension_are_never_broadcast(spark):
    # ranges, as Spark knows that they are small
    fact = spark.range(3).selectExpr("id div 2 + 1 AS user_id", "substring('abc', int(id) + 1, 1) AS session_id")
    dim = spark.range(1).selectExpr("id + 1 AS user_id", "30 AS age")
    joined = skew.salted_join(fact, dim, "user_id", "session_id", salts=7)
    assert "Broadcast" not in plan_of(joined)
    assert sorted(map(tuple, joined.collect())) == [(1, "a", 30), (1, "b", 30)]


@pytest.mark.parametrize("name", ["qualified_actions", "page_conversion_by_day"])
def test_copies_are_dropped_where_sessions_are_gathered(spark, name):
    assert "hashpartitioning(action_seq" not in plan_of(getattr(Q, name)(spark, data_dir("odd")))


def test_quality_report_sorts_no_actions(spark):
    t = Tables(spark, data_dir("odd"))
    report = ingest.action_log_quality_report(t.raw("user_visit_action"), t.cities, t.products, t.users)
    assert "SortAggregate" not in plan_of(report)


def test_page_transitions_gather_hours_once(spark):
    pairs = Q.page_transitions(spark, data_dir("odd"))
    pairs.collect()
    assert "ReusedExchange" in plan_of(pairs)


def test_a_sample_shuffles_no_more_candidates_than_the_largest_quota(spark):
    # made-up sessions: twenty in one hour of each of two days
    summary = spark.range(40).selectExpr(
        "concat('s', id) AS session_id", "CAST(concat('2026-03-0', id % 2 + 1, ' 10:00:00') AS timestamp_ntz) AS start_time",
        "array('shoes') AS search_keywords", "array(id) AS click_category_ids")
    most = largest_quota(summary, 10)
    sample = sample_sessions(summary, 10, most=most)
    limits = [line for line in plan_of(sample).splitlines() if "WindowGroupLimit" in line]
    assert most == 5 and limits and all(", 5, " in line for line in limits)
    assert sample.count() == 10 and rows_of(sample) == rows_of(sample_sessions(summary, 10))


def test_session_jobs_gather_a_bounded_number_of_actions_per_task(spark, monkeypatch):
    # made-up actions, two in each session, all delivered twice
    rows = [{"session_id": f"s{i // 2}", "action_time": "2026-03-01 10:00:00", "action_seq": i} for i in range(40)]
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    gathered = ingest.normalize_session_actions(actions(spark, rows + rows + [{"session_id": None}]))
    assert gathered.rdd.getNumPartitions() == 8
    assert sorted(r.action_seq for r in gathered.collect()) == list(range(40))
