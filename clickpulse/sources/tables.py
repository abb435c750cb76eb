"""Raw table readers.

Every reader applies an explicit schema, so a job never infers types from the
data and a changed file cannot silently change a column's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

USER_VISIT_ACTION = _schema(
    ("date", S), ("user_id", L), ("session_id", S), ("page_id", L), ("action_time", S),
    ("search_keyword", S), ("click_category_id", L), ("click_product_id", L),
    ("order_category_ids", S), ("order_product_ids", S), ("pay_category_ids", S),
    ("pay_product_ids", S), ("city_id", L), ("action_seq", L),
)
USER_INFO = _schema(
    ("user_id", L), ("username", S), ("name", S), ("age", I), ("professional", S),
    ("city", S), ("sex", S),
)
USER_BASE_INFO = _schema(("user_id", L), ("username", S), ("regist_time", S))
USER_ACTION_LOG = _schema(
    ("log_id", L), ("user_id", L), ("action_time", S), ("action_type", L), ("purchase_money", D),
)
AD_CLICK_LOG = _schema(
    ("click_id", L), ("click_time", S), ("user_id", L), ("ad_id", L), ("area", S), ("city", S),
)
PRODUCT_INFO = _schema(("product_id", L), ("product_name", S), ("extend_info", S))
CITY_INFO = _schema(("city_id", L), ("city_name", S), ("area", S))
TASK_INFO = _schema(
    ("task_id", L), ("task_name", S), ("create_time", S), ("start_time", S), ("finish_time", S),
    ("task_type", S), ("task_status", S), ("task_param", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "user_base_info": USER_BASE_INFO,
    "user_action_log": USER_ACTION_LOG,
    "ad_click_log": AD_CLICK_LOG,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "task_info": TASK_INFO,
}


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored under ``folder`` as ``<name>.<fmt>`` with its schema."""
    path = os.path.join(folder, f"{name}.{fmt}")
    return spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(path)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (a metastore table or a view)."""
    return spark.table(name)


def json_source(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines with an explicit schema; malformed lines give null fields."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given.

    Credentials belong in ``properties`` (taken from configuration by the
    caller), never in code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def sql_over_views(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Register frames as temporary views under their keyword names and run ``sql`` over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
