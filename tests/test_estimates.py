"""Approximate jobs stay within their stated error of brute-force answers."""

from pyspark.sql import functions as F

from clickpulse.plans import queries as Q
from clickpulse.plans.catalog import Tables
from clickpulse.operators import sessions
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


def test_hot_keys_find_heavy_users(spark):
    for sf in FOLDERS:
        folder = data_dir(sf)
        acts = Tables(spark, folder).actions.where(F.col("user_id").isNotNull())
        total = acts.count()
        true = {r.user_id: r["count"] / total for r in acts.groupBy("user_id").count().collect()}
        got = {r.user_id: r.share for r in Q.hot_keys(spark, folder).collect()}
        assert got == {user: share for user, share in true.items() if share >= 0.05}


def test_top_products_within_error(spark):
    for sf in FOLDERS:
        folder = data_dir(sf)
        clicks = Tables(spark, folder).actions.where(F.col("click_product_id").isNotNull())
        n = clicks.count()
        true = {r.click_product_id: r["count"] for r in clicks.groupBy("click_product_id").count().collect()}
        kth = sorted(true.values(), reverse=True)[19]
        got = Q.top_products_approx(spark, folder).orderBy("rank").collect()
        assert [r["rank"] for r in got] == list(range(1, 21))
        for r in got:
            assert abs(r.click_count - true[r.product_id]) <= 0.001 * n
            assert true[r.product_id] >= kth - 0.002 * n


def test_duration_quantiles_rank_error(spark):
    for sf in FOLDERS:
        folder = data_dir(sf)
        values = sorted(r[0] for r in sessions.session_summary(Tables(spark, folder).actions)
                        .where("visit_length is not null").select("visit_length").collect())
        n = len(values)
        for r in Q.session_duration_quantiles(spark, folder).collect():
            lo = sum(1 for v in values if v < r.visit_length)
            hi = sum(1 for v in values if v <= r.visit_length)
            target = r.q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _check_distinct(got, true):
    assert set(got) == set(true)
    for k, v in true.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_distinct_sessions_per_category(spark):
    for sf in FOLDERS:
        folder = data_dir(sf)
        acts = Tables(spark, folder).actions.where("click_category_id is not null and session_id is not null")
        true = {r[0]: r[1] for r in acts.groupBy("click_category_id").agg(F.count_distinct("session_id")).collect()}
        got = {r.category_id: r.sessions for r in Q.distinct_sessions_per_category_approx(spark, folder).collect()}
        _check_distinct(got, true)


def test_distinct_users_per_area_day(spark):
    for sf in FOLDERS:
        folder = data_dir(sf)
        t = Tables(spark, folder)
        cities = t.cities.select("city_id", F.trim("area").alias("area")).where("area is not null")
        acts = t.actions.where("user_id is not null and action_time is not null").join(cities, "city_id")
        true = {(r[0], r[1]): r[2] for r in acts.groupBy(F.to_date("action_time"), "area")
                .agg(F.count_distinct("user_id")).collect()}
        got = {(r.day, r.area): r.users for r in Q.distinct_users_per_area_day(spark, folder).collect()}
        _check_distinct(got, true)
