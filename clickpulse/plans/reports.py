"""The four task reports.

Each report decodes its task, builds one plan over the task's dates and, when
``out_dir`` is given, stores its results under the task id (replacing that
task's earlier rows). Only the task's one parameter row reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators import categories, pages, products, sessions, users
from clickpulse.operators.filters import filter_sessions
from clickpulse.operators.sampling import largest_quota, sample_sessions
from clickpulse.plans.catalog import Tables
from clickpulse.plans.params import TaskError, TaskParams, checked_budget, load_task, sample_budget
from clickpulse.sources.sinks import read_result, result_sink

SESSION_TABLES = ("session_aggr_stat", "session_random_extract", "session_detail", "top_category", "top_category_session")
PAGE_TABLES = ("page_convert_rate",)
PRODUCT_TABLES = ("area_top_product",)
ACTIVITY_TABLES = ("user_activity_ranking",)
DETAIL_COLUMNS = [
    "action_seq", "user_id", "session_id", "page_id", "action_time", "search_keyword", "click_category_id",
    "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids",
]


def _task(tables: Tables, task_id: int, task_type: str, params: TaskParams | None = None) -> TaskParams:
    params = (params or load_task(tables.tasks, task_id)).require()
    if params.task_type != task_type:
        raise TaskError(f"task {task_id} is a {params.task_type} task, not a {task_type} task")
    return params


def segment_sessions(tables: Tables, params: TaskParams, acts: DataFrame | None = None) -> DataFrame:
    """Sessions in the task's dates, with user attributes, that meet the task's segment."""
    if acts is None:
        acts = tables.session_actions_in(params.start_date, params.end_date)
    joined = sessions.session_with_users(sessions.session_summary(acts), tables.users)
    return filter_sessions(
        joined,
        start_age=params.start_age, end_age=params.end_age, professionals=params.professionals,
        cities=params.cities, sex=params.sex, keywords=params.keywords, category_ids=params.category_ids,
    )


def qualified_actions(actions: DataFrame, chosen_sessions: DataFrame) -> DataFrame:
    """Actions of the chosen sessions (a semi join: each action at most once)."""
    return actions.join(chosen_sessions.select("session_id"), "session_id", "left_semi")


def session_detail(actions: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Raw actions of the given sessions, each action once even if a session is given twice."""
    return actions.join(session_ids.select("session_id").distinct(), "session_id", "left_semi").select(*DETAIL_COLUMNS)


def session_report(tables: Tables, task_id: int, out_dir: str | None = None, budget: int = 100, k: int = 10,
                   params: TaskParams | None = None) -> DataFrame:
    """One row of bucket shares for a session task; with ``out_dir``, all five result tables stored.

    The segment's sessions are persisted once and shared by the shares, the
    sample, the category ranking and the session details.
    """
    params = _task(tables, task_id, "session", params)
    if out_dir is None:
        stats = sessions.session_stats(segment_sessions(tables, params))
        return stats.select(F.lit(task_id).cast("long").alias("task_id"), *stats.columns)
    # the task's actions and its segment feed five results: compute each once
    acts = _reused(tables, tables.session_actions_in(params.start_date, params.end_date))
    chosen = segment_sessions(tables, params, acts).persist(StorageLevel.MEMORY_AND_DISK)
    stats = sessions.session_stats(chosen)
    row = stats.select(F.lit(task_id).cast("long").alias("task_id"), *stats.columns)
    try:
        qualified = qualified_actions(acts, chosen)
        result_sink(stats, out_dir, "session_aggr_stat", task_id)
        sample = sample_sessions(chosen, budget=budget, seed=task_id, most=largest_quota(chosen, budget))
        result_sink(sample, out_dir, "session_random_extract", task_id)
        result_sink(categories.top_categories(categories.category_metrics(qualified), k), out_dir, "top_category",
                    task_id)
        # later steps read the small stored results back instead of deriving them again
        top = _stored(tables, out_dir, "top_category", task_id, ["category_id"])
        result_sink(categories.top_sessions_per_category(qualified, top, k), out_dir, "top_category_session", task_id)
        ids = _stored(tables, out_dir, "session_random_extract", task_id, ["session_id"]).unionByName(
            _stored(tables, out_dir, "top_category_session", task_id, ["session_id"]))
        result_sink(session_detail(acts, ids), out_dir, "session_detail", task_id)
    finally:
        chosen.unpersist()
        acts.unpersist()
    return _stored(tables, out_dir, "session_aggr_stat", task_id, row.columns)


def session_report_sample_budget(tables: Tables, task_id: int, out_dir: str, budget: int | str | None = None,
                                 k: int = 10) -> DataFrame:
    """``session_report`` with a chosen sample budget, by default the task's own.

    Adds the budget and the number of sessions that were sampled. A bad budget
    is an error before anything is stored.
    """
    params = _task(tables, task_id, "session")
    budget = sample_budget(tables.tasks, task_id) if budget is None else checked_budget(budget)
    report = session_report(tables, task_id, out_dir, budget, k, params)
    sampled = _stored(tables, out_dir, "session_random_extract", task_id, ["session_id"]).count()
    shares = [c for c in report.columns if c != "task_id"]
    return report.select("task_id", F.lit(budget).cast("long").alias("sample_budget"),
                         F.lit(sampled).cast("long").alias("sampled_sessions"), *shares)


def _reused(tables: Tables, acts: DataFrame) -> DataFrame:
    """Actions read by several steps: persisted when typed from the raw log (which costs a shuffle);
    a stored typed log is cheaper to scan again, partition-pruned, than to persist."""
    return acts if tables.actions_are_stored else acts.persist(StorageLevel.MEMORY_AND_DISK)


def _stored(tables: Tables, out_dir: str, table: str, task_id: int, columns: list[str]) -> DataFrame:
    """A task's stored rows, so the caller reads the result instead of computing it again."""
    return read_result(tables.spark, out_dir, table).where(F.col("task_id") == task_id).select(*columns)


def page_conversion(acts: DataFrame, flow) -> DataFrame:
    counts = pages.page_pair_counts(pages.page_transitions(acts), flow)
    return pages.page_conversion(counts, pages.start_page_views(acts, flow))


def page_conversion_report(tables: Tables, task_id: int, out_dir: str | None = None,
                           params: TaskParams | None = None) -> DataFrame:
    """One row ``(task_id, convert_rate)`` for a page task, ``from,to=rate`` per hop joined by ``|``."""
    params = _task(tables, task_id, "page", params)
    # only actions of sessions count; a stored log may have them by session, which saves gathering them
    days = tables.session_actions_in if tables.actions_are_stored else tables.actions_in
    acts = days(params.start_date, params.end_date)
    if out_dir is None:
        text = pages.conversion_text(page_conversion(acts, params.target_page_flow))
        return text.select(F.lit(task_id).cast("long").alias("task_id"), "convert_rate")
    # transitions and start views both read the task's actions: type them once
    acts = _reused(tables, acts)
    try:
        text = pages.conversion_text(page_conversion(acts, params.target_page_flow))
        result_sink(text, out_dir, "page_convert_rate", task_id)
    finally:
        acts.unpersist()
    return _stored(tables, out_dir, "page_convert_rate", task_id, ["task_id", "convert_rate"])


def area_top_products_report(tables: Tables, task_id: int, out_dir: str | None = None, k: int = 3,
                             params: TaskParams | None = None) -> DataFrame:
    """The ``k`` most clicked known products per area over a product task's dates."""
    params = _task(tables, task_id, "product", params)
    acts = tables.actions_in(params.start_date, params.end_date)
    counts = products.area_product_clicks(products.clicks_with_city(acts, tables.cities))
    ranked = products.area_top_products(products.clicks_with_product(counts, tables.products), k)
    if out_dir is None:
        return ranked
    result_sink(ranked, out_dir, "area_top_product", task_id)
    return _stored(tables, out_dir, "area_top_product", task_id, ranked.columns)


RANKING_METRICS = {
    "visits": "visit_count",
    "spend": "spend",
    "visit_growth": "visit_growth",
    "spend_growth": "spend_growth",
    "new_user_actions": "action_count",
    "new_user_spend": "spend",
}


def user_rankings(tables: Tables, current: tuple, previous: tuple, regist: tuple, k: int = 10) -> DataFrame:
    """The six user rankings as one table ``(ranking, rank, user_id, username, metric)``.

    One per-user metrics table (one scan of the log, one row per active
    user) feeds all six rankings.
    """
    metrics = users.user_activity_metrics(tables.activity, tables.registrations, current, previous, regist)
    return users.rankings_from_metrics(metrics, k)


def user_activity_report(tables: Tables, task_id: int, out_dir: str | None = None, k: int = 10,
                         params: TaskParams | None = None) -> DataFrame:
    """Six user rankings for an activity task's current and previous periods and cohort."""
    p = _task(tables, task_id, "activity", params)
    if None in (p.previous_start_date, p.previous_end_date, p.regist_start_date, p.regist_end_date):
        raise TaskError(f"task {task_id}: an activity task needs previous and registration dates")
    first = min(p.start_date, p.previous_start_date, p.regist_start_date)
    last = max(p.end_date, p.previous_end_date, p.regist_end_date + dt.timedelta(days=7))
    metrics = users.user_activity_metrics(
        tables.activity_in(first, last), tables.registrations, (p.start_date, p.end_date),
        (p.previous_start_date, p.previous_end_date), (p.regist_start_date, p.regist_end_date),
    )
    if out_dir is None:
        return users.rankings_from_metrics(metrics, k)
    # the six rankings read the per-user table six times: compute it once
    metrics = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = users.rankings_from_metrics(metrics, k)
    try:
        result_sink(ranked, out_dir, "user_activity_ranking", task_id)
    finally:
        metrics.unpersist()
    return _stored(tables, out_dir, "user_activity_ranking", task_id, ranked.columns)
