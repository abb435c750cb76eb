"""Column expressions on hand-built values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import (
    area_level,
    half_up_ratio,
    parse_id_list,
    parse_time,
    product_status,
    random_prefix,
    remove_random_prefix,
    salt_of,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_time_accepts_one_digit_hours_and_nulls_junk(spark):
    values = ["2016-10-01 7:05:09", "2026-03-09 17:05:09", "2026-03-09 24:61:07", "2026/03/07 10:00", "",
              "null", None, "2026-02-30 10:00:00", " 2026-03-09 17:05:09"]
    got = [r[0] for r in one_col(spark, values).select(parse_time("v")).collect()]
    assert got == [dt.datetime(2016, 10, 1, 7, 5, 9), dt.datetime(2026, 3, 9, 17, 5, 9)] + [None] * 7


def test_parse_id_list(spark):
    values = [",1,2,", "3, 4 ,,x", "x", "", None, "5,5,6", "99999999999999999999999"]
    got = [r[0] for r in one_col(spark, values).select(parse_id_list("v")).collect()]
    assert got == [[1, 2], [3, 4], None, None, None, [5, 5, 6], None]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(29, 200), (3, 40), (0, 0), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d")).collect()]
    assert got == [0.15, 0.08, None, 0.33, 0.67, None]


def test_product_status(spark):
    values = ['{"product_status": 0}', '{"product_status": "0"}', '{"product_status": 1}', "{product_status: 0",
              "", None, '{"warehouse": "w1"}', '{"product_status":0,"warehouse":"w05"}']
    got = [r[0] for r in one_col(spark, values).select(product_status("v")).collect()]
    assert got == ["Self", "Self", "Third Party", "Third Party", "Third Party", "Third Party", "Third Party", "Self"]


def test_area_level(spark):
    values = ["China North", "China East", "China South", "China Middle", "West North", "West South",
              "Northeast", "china north", None]
    got = [r[0] for r in one_col(spark, values).select(area_level("v")).collect()]
    assert got == ["A Level", "A Level", "B Level", "B Level", "C Level", "C Level", "D Level", "D Level", "D Level"]


def test_salt_prefix_round_trip_keeps_underscores(spark):
    df = one_col(spark, ["a_b", "x", "s_1_2", "_"])
    salted = df.select("v", random_prefix("v", salt_of("v", 10)).alias("s"))
    back = salted.select("v", "s", remove_random_prefix("s").alias("r")).collect()
    assert all(r["v"] == r["r"] for r in back)
    assert all(0 <= int(r["s"].split("_", 1)[0]) < 10 for r in back)
    assert one_col(spark, ["3_a_b"]).select(remove_random_prefix("v")).first()[0] == "a_b"


def test_product_status_needs_valid_json(spark):
    values = ['{"product_status": 0} trailing', '[{"product_status": 0}]', '{"product_status": "0 "}']
    got = [r[0] for r in one_col(spark, values).select(product_status("v")).collect()]
    assert got == ["Third Party"] * 3
