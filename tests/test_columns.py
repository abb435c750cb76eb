"""Jobs return its columns in their order and with their types."""

import pytest

from clickpulse.plans import queries
from tests.conftest import data_dir

COLUMNS = {
    (
        "action_seq bigint, date date, user_id bigint, session_id string, page_id bigint, "
        "action_time timestamp_ntz, search_keyword string, click_category_id bigint, "
        "click_product_id bigint, order_category_ids array<bigint>, order_product_ids array<bigint>, "
        "pay_category_ids array<bigint>, pay_product_ids array<bigint>, city_id bigint"
    ): ["action_log_ingest", "qualified_actions"],
    "check_name string, row_count bigint": ["action_log_quality_report"],
    (
        "log_id bigint, user_id bigint, action_time timestamp_ntz, action_type bigint, "
        "purchase_money double"
    ): ["activity_log_ingest"],
    (
        "log_id bigint, user_id bigint, username string, regist_time timestamp_ntz, "
        "action_time timestamp_ntz, action_type bigint, purchase_money double"
    ): ["activity_with_users", "cohort_first_week_actions"],
    "ad_id bigint, click_count bigint, purchase_count bigint, buyer_count bigint, revenue double": ["ad_purchase_attribution"],
    "city_id bigint, area string, area_level string": ["area_levels"],
    "area string, product_id bigint, click_count bigint, city_infos string": ["area_product_clicks"],
    "date date, area string, rank int, product_id bigint, click_count bigint": ["area_top_products_daily"],
    (
        "area string, area_level string, rank int, product_id bigint, click_count bigint, "
        "city_infos string, product_name string, product_status string"
    ): ["area_top_products_report"],
    (
        "session_id string, user_id bigint, start_time timestamp_ntz, visit_length bigint, "
        "step_length bigint, search_keywords array<string>, click_category_ids array<bigint>, age int, "
        "professional string, city string, sex string"
    ): ["broadcast_user_join", "salted_user_join", "session_filter", "session_with_users", "skew_split_join"],
    "category_id bigint, click_count bigint": ["category_click_counts", "salted_category_click_counts"],
    (
        "category_id bigint, click_count bigint, order_count bigint, pay_count bigint, order_rate double, "
        "pay_rate double"
    ): ["category_conversion_rates"],
    "category_id bigint, click_count bigint, order_count bigint, pay_count bigint": ["category_metrics"],
    "category_id bigint, order_count bigint": ["category_order_counts"],
    "category_id bigint, pay_count bigint": ["category_pay_counts"],
    "category_id bigint, session_id string, click_count bigint": ["category_session_clicks"],
    "city_id bigint, city_name string, area string": ["city_dimension_load"],
    "action_seq bigint, city_id bigint, city_name string, area string, product_id bigint": ["clicks_with_city"],
    (
        "area string, product_id bigint, click_count bigint, city_infos string, product_name string, "
        "product_status string"
    ): ["clicks_with_product"],
    (
        "regist_day date, registered_users bigint, active_users bigint, buying_users bigint, "
        "first_week_spend double"
    ): ["cohort_first_week_summary"],
    "day date, measure string, bucket string, session_count bigint, ratio double": ["daily_session_stats"],
    "category_id bigint, sessions bigint": ["distinct_sessions_per_category_approx"],
    "day date, area string, users bigint": ["distinct_users_per_area_day"],
    (
        "hop int, from_page bigint, to_page bigint, entered_sessions bigint, passed_sessions bigint, "
        "strict_rate double, pair_count bigint, rate double"
    ): ["funnel_strict_conversion"],
    "user_id bigint, share double": ["hot_keys"],
    "day date, hour int, session_count bigint, quota bigint": ["hourly_quota"],
    (
        "action_seq bigint, kind string, position int, session_id string, category_id bigint, "
        "product_id bigint"
    ): ["order_pay_id_lines"],
    "hop int, from_page bigint, to_page bigint, pair_count bigint, rate double": ["page_conversion"],
    "day date, hop int, from_page bigint, to_page bigint, pair_count bigint, rate double": ["page_conversion_by_day"],
    "task_id bigint, convert_rate string": ["page_conversion_report"],
    "hop int, from_page bigint, to_page bigint, pair_count bigint": ["page_pair_counts"],
    "from_page bigint, to_page bigint, pair_count bigint, from_views bigint, rate double": ["page_pair_rates"],
    "session_id string, step int, from_page bigint, to_page bigint": ["page_transitions"],
    (
        "user_id bigint, visits_current bigint, visits_previous bigint, visit_growth bigint, "
        "spend_current double, spend_previous double, spend_growth double"
    ): ["period_delta"],
    "product_id bigint, product_status string": ["product_status"],
    "product_id bigint, rank int, companion_id bigint, basket_count bigint, share double": ["products_bought_together"],
    "user_id bigint, username string, regist_time timestamp_ntz": ["registration_ingest"],
    "key string, salted_key string, restored_key string": ["salted_key_round_trip"],
    "sex string, age_band int, session_count bigint, avg_visit_length double, avg_step_length double": ["segment_session_stats"],
    "measure string, bucket string, session_count bigint": ["session_buckets"],
    (
        "action_seq bigint, user_id bigint, session_id string, page_id bigint, action_time timestamp_ntz, "
        "search_keyword string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids array<bigint>, order_product_ids array<bigint>, "
        "pay_category_ids array<bigint>, pay_product_ids array<bigint>"
    ): ["session_detail"],
    "q double, visit_length bigint": ["session_duration_quantiles"],
    (
        "session_id string, start_time timestamp_ntz, search_keywords array<string>, "
        "click_category_ids array<bigint>"
    ): ["session_sample"],
    (
        "session_id string, user_id bigint, start_time timestamp_ntz, visit_length bigint, "
        "step_length bigint, search_keywords array<string>, click_category_ids array<bigint>"
    ): ["session_summary"],
    "day date, hour int, session_count bigint": ["sessions_per_hour"],
    "page_id bigint, view_count bigint": ["start_page_views"],
    (
        "task_id bigint, task_type string, param_ok boolean, start_date date, end_date date, "
        "start_age int, end_age int, professionals array<string>, cities array<string>, sex string, "
        "keywords array<string>, category_ids array<bigint>, target_page_flow array<bigint>, "
        "previous_start_date date, previous_end_date date, regist_start_date date, regist_end_date date"
    ): ["task_params"],
    "rank int, category_id bigint, click_count bigint, order_count bigint, pay_count bigint": ["top_categories"],
    "rank int, user_id bigint, username string, action_count bigint": ["top_new_users_by_actions"],
    "rank int, user_id bigint, username string, spend double": ["top_new_users_by_spend", "top_users_by_spend"],
    "rank int, product_id bigint, click_count bigint": ["top_products_approx"],
    "day date, rank int, keyword string, searches bigint, sessions bigint": ["top_search_keywords"],
    "category_id bigint, rank int, session_id string, click_count bigint": ["top_sessions_per_category"],
    "rank int, user_id bigint, spend_growth double": ["top_spend_growth"],
    "rank int, user_id bigint, username string, visit_count bigint": ["top_users_by_visits"],
    "rank int, user_id bigint, visit_growth bigint": ["top_visit_growth"],
    "category_id bigint": ["touched_categories"],
    (
        "user_id bigint, product_id bigint, order_count bigint, first_order_time timestamp_ntz, "
        "last_order_time timestamp_ntz"
    ): ["unpaid_orders"],
}


@pytest.mark.parametrize("name, columns", [(name, columns) for columns, names in COLUMNS.items() for name in names])
def test_columns_and_types(spark, name, columns):
    found = getattr(queries, name)(spark, data_dir("odd"))
    assert ", ".join(f"{column} {kind}" for column, kind in found.dtypes) == columns
