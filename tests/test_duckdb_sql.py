"""Every job with a DuckDB SQL statement of its result returns exactly the rows DuckDB computes."""

import pytest

from clickpulse.operators import ads, baskets, categories, ingest, pages, products, sampling, search, session_facts, sessions, users
from clickpulse.plans import queries as Q
from clickpulse.streaming import totals
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "action_log_ingest": (Q.action_log_ingest, ingest.ACTION_LOG_INGEST_SQL),
    "activity_log_ingest": (Q.activity_log_ingest, ingest.ACTIVITY_LOG_INGEST_SQL),
    "registration_ingest": (Q.registration_ingest, ingest.REGISTRATION_INGEST_SQL),
    "session_summary": (Q.session_summary, sessions.SESSION_SUMMARY_SQL),
    "session_buckets": (Q.session_buckets, sessions.SESSION_BUCKETS_SQL),
    "session_stats": (Q.session_stats, sessions.SESSION_STATS_SQL),
    "sessions_per_hour": (Q.sessions_per_hour, sessions.SESSIONS_PER_HOUR_SQL),
    "session_with_users": (Q.session_with_users, sessions.SESSION_WITH_USERS_SQL),
    "broadcast_user_join": (Q.broadcast_user_join, sessions.SESSION_WITH_USERS_SQL),
    "salted_user_join": (Q.salted_user_join, sessions.SESSION_WITH_USERS_SQL),
    "skew_split_join": (Q.skew_split_join, sessions.SESSION_WITH_USERS_SQL),
    "segment_session_stats": (Q.segment_session_stats, sessions.SEGMENT_SESSION_STATS_SQL),
    "daily_session_stats": (Q.daily_session_stats, sessions.DAILY_SESSION_STATS_SQL),
    "touched_categories": (Q.touched_categories, categories.TOUCHED_CATEGORIES_SQL),
    "category_click_counts": (Q.category_click_counts, categories.CATEGORY_CLICK_COUNTS_SQL),
    "salted_category_click_counts": (Q.salted_category_click_counts, categories.CATEGORY_CLICK_COUNTS_SQL),
    "category_order_counts": (Q.category_order_counts, categories.CATEGORY_ORDER_COUNTS_SQL),
    "category_pay_counts": (Q.category_pay_counts, categories.CATEGORY_PAY_COUNTS_SQL),
    "category_metrics": (Q.category_metrics, categories.CATEGORY_METRICS_SQL),
    "category_conversion_rates": (Q.category_conversion_rates, categories.CATEGORY_CONVERSION_RATES_SQL),
    "top_categories": (Q.top_categories, categories.TOP_CATEGORIES_SQL),
    "category_session_clicks": (Q.category_session_clicks, categories.CATEGORY_SESSION_CLICKS_SQL),
    "top_sessions_per_category": (Q.top_sessions_per_category, categories.TOP_SESSIONS_PER_CATEGORY_SQL),
    "order_pay_id_lines": (Q.order_pay_id_lines, categories.ORDER_PAY_ID_LINES_SQL),
    "page_transitions": (Q.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    "start_page_views": (Q.start_page_views, pages.START_PAGE_VIEWS_SQL),
    "page_pair_counts": (Q.page_pair_counts, pages.PAGE_PAIR_COUNTS_SQL),
    "page_conversion": (Q.page_conversion, pages.PAGE_CONVERSION_SQL),
    "page_pair_rates": (Q.page_pair_rates, pages.PAGE_PAIR_RATES_SQL),
    "area_levels": (Q.area_levels, products.AREA_LEVELS_SQL),
    "product_status": (Q.product_status, products.PRODUCT_STATUS_SQL),
    "city_dimension_load": (Q.city_dimension_load, products.CITY_DIMENSION_SQL),
    "clicks_with_city": (Q.clicks_with_city, products.CLICKS_WITH_CITY_SQL),
    "area_product_clicks": (Q.area_product_clicks, products.AREA_PRODUCT_CLICKS_SQL),
    "clicks_with_product": (Q.clicks_with_product, products.CLICKS_WITH_PRODUCT_SQL),
    "area_top_products_daily": (Q.area_top_products_daily, products.AREA_TOP_PRODUCTS_DAILY_SQL),
    "activity_with_users": (Q.activity_with_users, users.ACTIVITY_WITH_USERS_SQL),
    "top_users_by_visits": (Q.top_users_by_visits, users.TOP_USERS_BY_VISITS_SQL),
    "top_users_by_spend": (Q.top_users_by_spend, users.TOP_USERS_BY_SPEND_SQL),
    "period_delta": (Q.period_delta, users.PERIOD_DELTA_SQL),
    "top_visit_growth": (Q.top_visit_growth, users.TOP_VISIT_GROWTH_SQL),
    "top_spend_growth": (Q.top_spend_growth, users.TOP_SPEND_GROWTH_SQL),
    "cohort_first_week_actions": (Q.cohort_first_week_actions, users.COHORT_FIRST_WEEK_ACTIONS_SQL),
    "top_new_users_by_actions": (Q.top_new_users_by_actions, users.TOP_NEW_USERS_BY_ACTIONS_SQL),
    "top_new_users_by_spend": (Q.top_new_users_by_spend, users.TOP_NEW_USERS_BY_SPEND_SQL),
    "cohort_first_week_summary": (Q.cohort_first_week_summary, users.COHORT_FIRST_WEEK_SUMMARY_SQL),
    "action_log_quality_report": (Q.action_log_quality_report, ingest.ACTION_LOG_QUALITY_REPORT_SQL),
    "top_search_keywords": (Q.top_search_keywords, search.TOP_SEARCH_KEYWORDS_SQL),
    "hourly_quota": (Q.hourly_quota, sampling.HOURLY_QUOTA_SQL),
    "products_bought_together": (Q.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "unpaid_orders": (Q.unpaid_orders, baskets.UNPAID_ORDERS_SQL),
    "ad_purchase_attribution": (Q.ad_purchase_attribution, ads.AD_PURCHASE_ATTRIBUTION_SQL),
    "ad_click_blacklist": (Q.ad_click_blacklist, ads.AD_CLICK_BLACKLIST_SQL),
    "session_fact_build": (Q.session_fact_build, session_facts.SESSION_FACTS_SQL),
    "activity_running_totals": (Q.activity_running_totals, totals.RUNNING_TOTALS_SQL),
    "page_conversion_by_day": (Q.page_conversion_by_day, pages.PAGE_CONVERSION_BY_DAY_SQL),
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, sf):
    query, sql = CASES[name]
    folder = data_dir(sf)
    assert_same(query(spark, folder), folder, sql)
