"""Named jobs over a folder of raw tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the raw
tables as ``<name>.parquet``, and returns the job's result as a lazy
DataFrame with the job's default parameters. Jobs that store results write
under the session's shared folder (``spark.checkpoint.dir``) and return what
they stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.labels import random_prefix, remove_random_prefix, salt_of
from clickpulse.operators import ads, baskets, categories, ingest, pages, products, search, session_facts, sessions, sketches, skew, users
from clickpulse.operators.filters import filter_sessions
from clickpulse.operators.sampling import hourly_quota as _hourly_quota
from clickpulse.operators.sampling import sample_sessions
from clickpulse.plans import reports, tasks
from clickpulse.plans.catalog import Tables
from clickpulse.plans.params import default_task_id, load_task
from clickpulse.plans.params import task_params as _task_params
from clickpulse.sources.sinks import shared_dir
from clickpulse.sources.tables import AD_CLICK_LOG, USER_ACTION_LOG
from clickpulse.streaming import ads as stream_ads
from clickpulse.streaming import ingest as stream_ingest
from clickpulse.streaming import state as stream_state
from clickpulse.streaming import totals as stream_totals

CURRENT_PERIOD = (dt.date(2026, 3, 16), dt.date(2026, 3, 30))
PREVIOUS_PERIOD = (dt.date(2026, 3, 1), dt.date(2026, 3, 15))
COHORT_RANGE = (dt.date(2026, 3, 1), dt.date(2026, 3, 15))
FLOW = pages.DEFAULT_FLOW


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _sessions(spark, folder) -> DataFrame:
    return sessions.session_summary(_t(spark, folder).actions_with("session_id"))


def _out(spark: SparkSession, *parts: str) -> str:
    return shared_dir(spark, "clickpulse", *parts)


def _source_tag(folder: str) -> str:
    """A short name for a source folder, so results of different sources never mix."""
    return hashlib.md5((folder if "://" in folder else os.path.abspath(folder)).encode()).hexdigest()[:12]


# ingest -------------------------------------------------------------------

def action_log_ingest(spark, folder) -> DataFrame:
    """Types the raw action log, one row per action_seq, and stores it partitioned by day."""
    path = _out(spark, "tables", _source_tag(folder), "user_visit_action_typed")
    ingest.write_actions(ingest.normalize_actions_for_storage(_t(spark, folder).raw("user_visit_action")), path)
    return spark.read.parquet(path).select(*ingest.ACTION_COLUMNS)


def activity_log_ingest(spark, folder) -> DataFrame:
    """Types the visit and purchase log, one row per log_id, and stores it."""
    path = _out(spark, "tables", _source_tag(folder), "user_action_log_typed")
    _t(spark, folder).activity.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registration_ingest(spark, folder) -> DataFrame:
    """One registration per user (earliest valid time and its name), stored."""
    path = _out(spark, "tables", _source_tag(folder), "registrations")
    _t(spark, folder).registrations.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def action_log_quality_report(spark, folder) -> DataFrame:
    """Counts of the raw action log's defects, one row per check, stored under the run date."""
    t = _t(spark, folder)
    report = ingest.action_log_quality_report(t.raw("user_visit_action"), t.cities, t.products, t.users)
    run_day = dt.date.today().isoformat()
    path = _out(spark, "tables", _source_tag(folder), "action_log_quality")
    report.withColumn("run_date", F.lit(run_day).cast("date")).write.mode("overwrite").partitionBy(
        "run_date").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.parquet(path).where(F.col("run_date") == F.lit(run_day).cast("date")).select(
        "check_name", "row_count")


def task_params(spark, folder) -> DataFrame:
    """Every task's JSON parameters decoded into typed columns."""
    return _task_params(_t(spark, folder).tasks)


def city_dimension_load(spark, folder) -> DataFrame:
    """The city dimension with areas trimmed."""
    return products.city_dimension(_t(spark, folder).cities)


# sessions -----------------------------------------------------------------

def session_summary(spark, folder) -> DataFrame:
    """One row per session: user, start, duration, steps, keywords and clicked categories."""
    return _sessions(spark, folder)


def _log_by_session(spark, folder) -> str:
    """Store the typed log as a catalog table organised by session; returns its name."""
    tag = _source_tag(folder)
    name = f"clickpulse_actions_{tag}"
    session_facts.store_actions_by_session(
        _t(spark, folder).raw("user_visit_action"), name, _out(spark, "tables", tag, "actions_by_session"))
    return name


def session_fact_build(spark, folder) -> DataFrame:
    """One wide row per session for dashboards, built from the typed log stored as a catalog table by session.

    Both are catalog tables (``clickpulse_actions_<source>`` and
    ``clickpulse_session_facts_<source>``); a rerun replaces them.
    """
    tag = _source_tag(folder)
    path = _out(spark, "tables", tag, "session_facts")
    return session_facts.build_session_facts(spark, _log_by_session(spark, folder), f"clickpulse_session_facts_{tag}", path)


def session_with_users(spark, folder) -> DataFrame:
    """Sessions of known users with age, profession, city and sex."""
    t = _t(spark, folder)
    return sessions.session_with_users(sessions.session_summary(t.actions_with("session_id")), t.users)


def _session_task(t: Tables, task_id: int | None = None):
    return load_task(t.tasks, task_id if task_id is not None else default_task_id(t.tasks, "session")).require()


def session_filter(spark, folder) -> DataFrame:
    """Sessions of the first session task's user segment, within its dates."""
    t = _t(spark, folder)
    return reports.segment_sessions(t, _session_task(t))


def qualified_actions(spark, folder) -> DataFrame:
    """Actions of the sessions in the first session task's segment."""
    t = _t(spark, folder)
    params = _session_task(t)
    acts = t.session_actions_in(params.start_date, params.end_date)
    return reports.qualified_actions(acts, reports.segment_sessions(t, params)).select(*ingest.ACTION_COLUMNS)


def session_buckets(spark, folder) -> DataFrame:
    """Session counts per duration bucket and per step bucket."""
    return sessions.session_buckets(_sessions(spark, folder))


def session_stats(spark, folder) -> DataFrame:
    """Session count and every bucket's share of it, in one row."""
    return sessions.session_stats(_sessions(spark, folder))


def sessions_per_hour(spark, folder) -> DataFrame:
    """Sessions starting in each day and hour."""
    return sessions.sessions_per_hour(_sessions(spark, folder))


def hourly_quota(spark, folder) -> DataFrame:
    """Sessions a budget-100 sample takes from each day and hour."""
    return _hourly_quota(sessions.sessions_per_hour(_sessions(spark, folder)), budget=100)


def session_sample(spark, folder) -> DataFrame:
    """A repeatable hour-stratified sample of sessions (budget 100, seed 0)."""
    return sample_sessions(_sessions(spark, folder), budget=100, seed=0)


def daily_session_stats(spark, folder) -> DataFrame:
    """Per day of session start: the day's sessions and every bucket's count and share."""
    return sessions.daily_session_stats(_sessions(spark, folder))


def segment_session_stats(spark, folder) -> DataFrame:
    """Session count and mean duration and depth per sex and ten-year age band."""
    return sessions.segment_session_stats(session_with_users(spark, folder))


def session_detail(spark, folder, k: int = 10) -> DataFrame:
    """Raw actions of the sessions that lead the top categories, each action once.

    They are looked up in the log stored by session: ``k`` sessions of ``k``
    categories are a small part of it at any size.
    """
    stored = spark.table(_log_by_session(spark, folder))
    top = categories.top_categories(categories.category_metrics(stored), k)
    chosen = categories.top_sessions_per_category(stored, top, k).select("session_id").distinct().collect()
    return session_facts.actions_of_sessions(stored, [r.session_id for r in chosen]).select(*reports.DETAIL_COLUMNS)


def session_duration_quantiles(spark, folder) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration."""
    return sketches.session_duration_quantiles(_sessions(spark, folder))


# categories ---------------------------------------------------------------

def touched_categories(spark, folder) -> DataFrame:
    """Categories that were clicked, ordered or paid for."""
    return categories.touched_categories(_t(spark, folder).actions_with("click_category_id", "order_category_ids", "pay_category_ids"))


def category_click_counts(spark, folder) -> DataFrame:
    """Clicks per category."""
    return categories.category_click_counts(_t(spark, folder).actions_with("click_category_id"))


def category_order_counts(spark, folder) -> DataFrame:
    """Occurrences of each category in order lists."""
    return categories.category_order_counts(_t(spark, folder).actions_with("order_category_ids"))


def category_pay_counts(spark, folder) -> DataFrame:
    """Occurrences of each category in payment lists."""
    return categories.category_pay_counts(_t(spark, folder).actions_with("pay_category_ids"))


def category_metrics(spark, folder) -> DataFrame:
    """Click, order and payment counts of every touched category."""
    return categories.category_metrics(_t(spark, folder).actions_with("click_category_id", "order_category_ids", "pay_category_ids"))


def category_conversion_rates(spark, folder) -> DataFrame:
    """Category metrics with order and payment conversion rates."""
    return categories.category_conversion_rates(category_metrics(spark, folder))


def top_categories(spark, folder) -> DataFrame:
    """The 10 leading categories by clicks, orders and payments."""
    return categories.top_categories(category_metrics(spark, folder), 10)


def category_session_clicks(spark, folder) -> DataFrame:
    """Clicks per category and session."""
    return categories.category_session_clicks(_t(spark, folder).actions_with("click_category_id"))


def top_sessions_per_category(spark, folder) -> DataFrame:
    """For each of the 10 leading categories, its 10 sessions with most clicks."""
    acts = _t(spark, folder).actions_with("click_category_id", "order_category_ids", "pay_category_ids")
    top = categories.top_categories(categories.category_metrics(acts), 10)
    return categories.top_sessions_per_category(_t(spark, folder).actions_with("click_category_id"), top, 10)


def order_pay_id_lines(spark, folder) -> DataFrame:
    """One row per position of every order and payment list, category and product side by side."""
    return categories.order_pay_id_lines(_t(spark, folder).actions_with(*ingest.LIST_COLUMNS))


def salted_category_click_counts(spark, folder) -> DataFrame:
    """Clicks per category, counted in two salted stages."""
    acts = _t(spark, folder).actions_with("click_category_id").withColumnRenamed("click_category_id", "category_id")
    return skew.salted_count(acts, "category_id", "action_seq", salts=10, name="click_count")


def distinct_sessions_per_category_approx(spark, folder) -> DataFrame:
    """Estimated distinct sessions that clicked each category."""
    acts = _t(spark, folder).actions_with("click_category_id")
    return sketches.approx_distinct(
        acts.withColumnRenamed("click_category_id", "category_id"), ["category_id"], "session_id", "sessions")


def top_search_keywords(spark, folder) -> DataFrame:
    """The 10 most searched keywords of each day, case and edge blanks ignored."""
    return search.top_search_keywords(_t(spark, folder).actions_with("search_keyword"), 10)


# pages --------------------------------------------------------------------

def _transitions(acts: DataFrame) -> DataFrame:
    return pages.page_transitions(acts)


def page_transitions(spark, folder) -> DataFrame:
    """Consecutive page pairs of every session in time order."""
    return _transitions(_t(spark, folder).delivered_actions)


def start_page_views(spark, folder) -> DataFrame:
    """Views of the default flow's first page."""
    return pages.start_page_views(_t(spark, folder).delivered_actions, FLOW)


def page_pair_counts(spark, folder) -> DataFrame:
    """Occurrences of each hop of the default flow 1,2,3,4,5."""
    return pages.page_pair_counts(_transitions(_t(spark, folder).delivered_actions), FLOW)


def page_conversion(spark, folder) -> DataFrame:
    """Conversion rate of each hop of the default flow."""
    acts = _t(spark, folder).delivered_actions
    return pages.page_conversion(pages.page_pair_counts(_transitions(acts), FLOW), pages.start_page_views(acts, FLOW))


def page_pair_rates(spark, folder) -> DataFrame:
    """Every observed page pair with its count and share of the source page's views."""
    acts = _t(spark, folder).actions
    return pages.page_pair_rates(acts)


def page_conversion_by_day(spark, folder) -> DataFrame:
    """Hop conversion rates of the default flow per day of session start."""
    acts = _t(spark, folder).delivered_actions
    return pages.page_conversion_by_day(acts, FLOW)


def funnel_strict_conversion(spark, folder) -> DataFrame:
    """Conversion of each hop of the default flow among the sessions that passed every earlier hop."""
    return pages.funnel_strict_conversion(_t(spark, folder).delivered_actions, FLOW)


# products -----------------------------------------------------------------

def clicks_with_city(spark, folder) -> DataFrame:
    """Product clicks in known cities with city name and area."""
    t = _t(spark, folder)
    return products.clicks_with_city(t.actions_with("click_product_id"), t.cities)


def area_product_clicks(spark, folder) -> DataFrame:
    """Clicks per area and product with the distinct city labels."""
    return products.area_product_clicks(clicks_with_city(spark, folder))


def clicks_with_product(spark, folder) -> DataFrame:
    """Area product clicks of known products with name and ownership status."""
    return products.clicks_with_product(area_product_clicks(spark, folder), _t(spark, folder).products)


def product_status(spark, folder) -> DataFrame:
    """Each product's ownership status from its JSON details."""
    return products.products_with_status(_t(spark, folder).products)


def area_levels(spark, folder) -> DataFrame:
    """Each city's area and its grade A to D."""
    return products.area_levels(_t(spark, folder).cities)


def area_top_products_daily(spark, folder) -> DataFrame:
    """The 3 most clicked known products per day and area."""
    t = _t(spark, folder)
    return products.area_top_products_daily(t.actions_with("click_product_id"), t.cities, t.products, 3)


def top_products_approx(spark, folder) -> DataFrame:
    """The 20 most clicked products by a bounded-memory estimate."""
    return sketches.top_products_approx(_t(spark, folder).actions_with("click_product_id"), 20)


def distinct_users_per_area_day(spark, folder) -> DataFrame:
    """Estimated distinct active users per area and day."""
    t = _t(spark, folder)
    dim = products.city_dimension(t.cities).where(F.col("area").isNotNull()).select("city_id", "area")
    acts = t.actions.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull())
    located = acts.join(dim, "city_id", "inner").withColumn("day", F.to_date("action_time"))
    return sketches.approx_distinct(located, ["day", "area"], "user_id", "users")


# joins under skew ---------------------------------------------------------

def broadcast_user_join(spark, folder) -> DataFrame:
    """Sessions with user attributes, the user table copied to every task."""
    t = _t(spark, folder)
    dims = t.users.select("user_id", "age", "professional", "city", "sex")
    sess = sessions.session_summary(t.actions_with("session_id")).where(F.col("user_id").isNotNull())
    joined = skew.broadcast_join(sess, dims, "user_id")
    return joined.select(*sessions.SESSION_COLUMNS, "age", "professional", "city", "sex")


def salted_user_join(spark, folder) -> DataFrame:
    """Sessions with user attributes, every user spread over 100 salts."""
    t = _t(spark, folder)
    dims = t.users.select("user_id", "age", "professional", "city", "sex")
    sess = sessions.session_summary(t.actions_with("session_id")).where(F.col("user_id").isNotNull())
    return skew.salted_join(sess, dims, "user_id", "session_id", salts=100).select(
        *sessions.SESSION_COLUMNS, "age", "professional", "city", "sex")


def hot_keys(spark, folder) -> DataFrame:
    """Users that hold at least 5% of the actions."""
    return skew.hot_keys(_t(spark, folder).actions, "user_id", threshold=0.05)


def skew_split_join(spark, folder) -> DataFrame:
    """Sessions with user attributes, only hot users salted."""
    t = _t(spark, folder)
    dims = t.users.select("user_id", "age", "professional", "city", "sex")
    sess = sessions.session_summary(t.actions_with("session_id")).where(F.col("user_id").isNotNull())
    # Copies of a few rows don't change which users are hot, so the raw log will do.
    hot = skew.hot_keys(t.raw("user_visit_action").select("user_id"), "user_id", threshold=0.05)
    return skew.skew_split_join(sess, dims, "user_id", "session_id", hot, salts=100).select(
        *sessions.SESSION_COLUMNS, "age", "professional", "city", "sex")


def salted_key_round_trip(spark, folder) -> DataFrame:
    """Session keys salted and restored, keys with underscores kept whole."""
    acts = _t(spark, folder).actions.where(F.col("session_id").isNotNull())
    keys = acts.select(
        F.concat("session_id", F.lit("_"), F.coalesce(F.col("user_id").cast("string"), F.lit("null"))).alias("key")
    ).distinct()
    salted = keys.withColumn("salted_key", random_prefix("key", salt_of("key", 10)))
    return salted.withColumn("restored_key", remove_random_prefix("salted_key"))


# user activity ------------------------------------------------------------

def activity_with_users(spark, folder) -> DataFrame:
    """Visits and purchases of registered users with name and registration time."""
    t = _t(spark, folder)
    return users.activity_with_users(t.activity, t.registrations)


def top_users_by_visits(spark, folder) -> DataFrame:
    """Registered users with most visits from 2026-03-16 to 2026-03-30."""
    t = _t(spark, folder)
    return users.top_users_by_visits(t.activity_in(*CURRENT_PERIOD), t.registrations, *CURRENT_PERIOD, k=10)


def top_users_by_spend(spark, folder) -> DataFrame:
    """Registered users who spent most from 2026-03-16 to 2026-03-30."""
    t = _t(spark, folder)
    return users.top_users_by_spend(t.activity_in(*CURRENT_PERIOD), t.registrations, *CURRENT_PERIOD, k=10)


def period_delta(spark, folder) -> DataFrame:
    """Per user: visits and spend in 2026-03-16..30 and 2026-03-01..15, and the change."""
    t = _t(spark, folder)
    first, last = min(CURRENT_PERIOD[0], PREVIOUS_PERIOD[0]), max(CURRENT_PERIOD[1], PREVIOUS_PERIOD[1])
    return users.period_delta(t.activity_in(first, last), CURRENT_PERIOD, PREVIOUS_PERIOD)


def top_visit_growth(spark, folder) -> DataFrame:
    """Users whose visits grew most between the two periods."""
    return users.top_visit_growth(period_delta(spark, folder), 10)


def top_spend_growth(spark, folder) -> DataFrame:
    """Users whose spend grew most between the two periods."""
    return users.top_spend_growth(period_delta(spark, folder), 10)


def cohort_first_week_actions(spark, folder) -> DataFrame:
    """First-week actions of users registered 2026-03-01..15."""
    t = _t(spark, folder)
    # The first week of the last one to register ends six days after the range.
    weeks = t.activity_in(COHORT_RANGE[0], COHORT_RANGE[1] + dt.timedelta(days=6))
    return users.cohort_first_week_actions(users.activity_with_users(weeks, t.registrations), *COHORT_RANGE)


def top_new_users_by_actions(spark, folder) -> DataFrame:
    """Users registered 2026-03-01..15 with most first-week actions."""
    return users.top_new_users_by_actions(cohort_first_week_actions(spark, folder), 10)


def top_new_users_by_spend(spark, folder) -> DataFrame:
    """Users registered 2026-03-01..15 who spent most in their first week."""
    return users.top_new_users_by_spend(cohort_first_week_actions(spark, folder), 10)


def cohort_first_week_summary(spark, folder) -> DataFrame:
    """Per registration day: registered, active and buying users and first-week spend."""
    t = _t(spark, folder)
    return users.cohort_first_week_summary(t.registrations, cohort_first_week_actions(spark, folder), *COHORT_RANGE)


# baskets and advertisements ---------------------------------------------------

def products_bought_together(spark, folder, k: int = 5) -> DataFrame:
    """For each product, the products most often paid for in the same session, to recommend beside it."""
    return baskets.products_bought_together(_t(spark, folder).actions_with("pay_product_ids"), k)


def unpaid_orders(spark, folder) -> DataFrame:
    """Products that users ordered and did not pay for afterwards, to remind them."""
    return baskets.unpaid_orders(_t(spark, folder).actions_with("order_product_ids", "pay_product_ids"))


def ad_purchase_attribution(spark, folder, days: int = 7) -> DataFrame:
    """Purchases and revenue per advertisement, each purchase credited to the last one its buyer clicked."""
    t = _t(spark, folder)
    return ads.ad_purchase_attribution(t.ad_clicks, t.purchases, days)


# task reports ---------------------------------------------------------------

def _default(t: Tables, kind: str) -> int:
    return default_task_id(t.tasks, kind)


def session_report(spark, folder) -> DataFrame:
    """The first session task's report: bucket shares row, with all five result tables stored."""
    t = _t(spark, folder)
    return reports.session_report(t, _default(t, "session"), _out(spark, "results", _source_tag(folder)))


def session_report_sample_budget(spark, folder, budget: int | None = None) -> DataFrame:
    """The first session task's report with a chosen number of sessions to sample (default: the task's, or 1000)."""
    t = _t(spark, folder)
    # a folder of its own: the plain session report stores the same tables with its own sample
    out = _out(spark, "results_with_budget", _source_tag(folder))
    return reports.session_report_sample_budget(t, _default(t, "session"), out, budget)


def page_conversion_report(spark, folder) -> DataFrame:
    """The first page task's conversion text, stored."""
    t = _t(spark, folder)
    return reports.page_conversion_report(t, _default(t, "page"), _out(spark, "results", _source_tag(folder)))


def area_top_products_report(spark, folder) -> DataFrame:
    """The first product task's top 3 products per area, stored."""
    t = _t(spark, folder)
    out = _out(spark, "results", _source_tag(folder))
    return reports.area_top_products_report(t, _default(t, "product"), out).select(
        "area", "area_level", "rank", "product_id", "click_count", "city_infos", "product_name", "product_status")


def user_activity_report(spark, folder) -> DataFrame:
    """The first activity task's six user rankings, stored."""
    t = _t(spark, folder)
    return reports.user_activity_report(t, _default(t, "activity"), _out(spark, "results", _source_tag(folder)))


def task_run(spark, folder, task_id: int | None = None) -> DataFrame:
    """Runs one task (default: the first session task) and counts the rows it stored."""
    t = _t(spark, folder)
    task_id = task_id if task_id is not None else _default(t, "session")
    return tasks.task_run(t, task_id, _out(spark, "results", _source_tag(folder)))


def stored_tables(spark, folder) -> Tables:
    """The tables with both logs typed and stored, for many jobs in a row.

    Actions are stored by session, so that jobs need not gather sessions again;
    the few that belong to no session are stored apart.
    """
    by_session = spark.table(_log_by_session(spark, folder))
    path = _out(spark, "tables", _source_tag(folder), "actions_without_session")
    others = _t(spark, folder).raw("user_visit_action").where(F.col("session_id").isNull())
    ingest.normalize_actions(others).write.mode("overwrite").parquet(path)
    everything = by_session.unionByName(spark.read.schema(by_session.schema).parquet(path))
    return Tables(spark, folder, actions=everything, session_actions=by_session, activity=activity_log_ingest(spark, folder))


def task_batch_run(spark, folder) -> DataFrame:
    """Runs every task, recording which were written, rejected or failed.

    Both logs are typed and stored once; every task reads its own days of them.
    """
    return tasks.task_batch_run(stored_tables(spark, folder), _out(spark, "results", _source_tag(folder)))


def segment_session_shares(spark, folder) -> DataFrame:
    """Bucket shares of the first session task's segment, without storing anything."""
    t = _t(spark, folder)
    return sessions.session_stats(reports.segment_sessions(t, _session_task(t)))


# incremental jobs -------------------------------------------------------------

def _stream_dirs(spark, folder, name):
    """Result and checkpoint folders of one incremental job over one source folder.

    The folder name carries the job's state layout version: a job whose state
    changes shape starts from a new checkpoint instead of an incompatible one.
    """
    version = stream_state.STATE_VERSIONS.get(name, 1)
    base = _out(spark, "streams", f"{name}_v{version}", _source_tag(folder))
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def _action_files(folder):
    # a glob, so the file source watches the folder for this table's files
    return os.path.join(folder, "user_visit_action.parque[t]")


def action_log_stream_ingest(spark, folder) -> DataFrame:
    """The action log typed by a file stream, copies dropped across batches."""
    table, checkpoint = _stream_dirs(spark, folder, "action_log")
    raw = stream_ingest.action_stream(spark, _action_files(folder))
    query = (raw.writeStream.foreachBatch(lambda b, i: stream_ingest.append_new_actions(b, i, table).unpersist())
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream_ingest.read_typed_log(spark, table)


def daily_category_metrics_upsert(spark, folder) -> DataFrame:
    """Per-day category metrics merged batch by batch from arriving log files."""
    table, checkpoint = _stream_dirs(spark, folder, "daily_category_metrics")
    log = table + "_log"
    raw = stream_ingest.action_stream(spark, _action_files(folder))
    query = (raw.writeStream.foreachBatch(lambda b, i: stream_ingest.merge_daily_category_metrics(b, i, log, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream_ingest.read_daily_category_metrics(spark, table)


def session_summary_stream(spark, folder) -> DataFrame:
    """Session summaries kept current by a stateful stream."""
    table, checkpoint = _stream_dirs(spark, folder, "session_summary")
    stream_state.start_session_summary(stream_ingest.action_stream(spark, _action_files(folder)), table,
                                       checkpoint).awaitTermination()
    return stream_state.current_session_summary(spark, table)


def sessions_per_hour_stream(spark, folder) -> DataFrame:
    """Hourly session starts kept current as late rows move session starts."""
    table, checkpoint = _stream_dirs(spark, folder, "sessions_per_hour")
    stream_state.start_sessions_per_hour(stream_ingest.action_stream(spark, _action_files(folder)), table,
                                         checkpoint).awaitTermination()
    return stream_state.current_sessions_per_hour(spark, table)


def page_pair_rates_stream(spark, folder) -> DataFrame:
    """Page-pair counts and rates kept current, late rows re-pairing their session."""
    table, checkpoint = _stream_dirs(spark, folder, "page_pair_rates")
    stream_state.start_page_pair_rates(stream_ingest.action_stream(spark, _action_files(folder)), table,
                                       checkpoint).awaitTermination()
    return stream_state.current_page_pair_rates(spark, table)


def area_product_clicks_stream(spark, folder) -> DataFrame:
    """Clicks per area and product kept current by a stream."""
    table, checkpoint = _stream_dirs(spark, folder, "area_product_clicks")
    raw = stream_ingest.action_stream(spark, _action_files(folder))
    stream_state.start_area_product_clicks(raw, _t(spark, folder).cities, table, checkpoint).awaitTermination()
    return stream_state.current_area_product_clicks(spark, table)


def activity_running_totals(spark, folder) -> DataFrame:
    """Running visit and spend totals per user and day, kept current by a stream of activity files."""
    table, checkpoint = _stream_dirs(spark, folder, "activity_totals")
    raw = stream_ingest.file_stream(spark, os.path.join(folder, "user_action_log.parque[t]"), USER_ACTION_LOG)
    query = (raw.writeStream.foreachBatch(lambda b, i: stream_totals.add_activity(b, i, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream_totals.read_running_totals(spark, table)


def _ad_click_stream(spark, folder) -> DataFrame:
    return stream_ingest.file_stream(spark, os.path.join(folder, "ad_click_log.parque[t]"), AD_CLICK_LOG)


def ad_click_blacklist(spark, folder, limit: int = stream_ads.CLICK_LIMIT) -> DataFrame:
    """Users who clicked one advertisement suspiciously often in a day, kept current by a stream."""
    table, checkpoint = _stream_dirs(spark, folder, f"ad_click_blacklist_{limit}")
    stream_ads.start_ad_click_blacklist(_ad_click_stream(spark, folder), table, checkpoint, limit).awaitTermination()
    return stream_ads.current_ad_click_blacklist(spark, table)


def ad_realtime_click_counts(spark, folder, limit: int = stream_ads.CLICK_LIMIT) -> DataFrame:
    """Clicks per day, place and advertisement kept current by a stream, blacklisted users' clicks apart."""
    table, checkpoint = _stream_dirs(spark, folder, "ad_click_counts")
    stream_ads.start_ad_click_counts(_ad_click_stream(spark, folder), table, checkpoint).awaitTermination()
    return stream_ads.current_ad_click_counts(spark, table, limit)
