"""Product clicks per area and the leading products of each area.

Clicks are counted per ``(area, product)`` before the product dimension is
joined, so the join sees one row per area and product instead of one per
click. Rankings use a window limited to the top k per area, which Spark
applies partially in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.labels import area_level, concat_long_string, product_status
from clickpulse.operators.ingest import ACTIONS_CTE, actions_between


def city_dimension(cities: DataFrame) -> DataFrame:
    """Cities with ``area`` trimmed of edge blanks, case kept, null staying null."""
    return cities.select("city_id", "city_name", F.trim("area").alias("area"))


def area_levels(cities: DataFrame) -> DataFrame:
    """Each city's trimmed area and its grade A to D."""
    dim = city_dimension(cities)
    return dim.select("city_id", "area", area_level("area").alias("area_level"))


def products_with_status(products: DataFrame) -> DataFrame:
    """Each product's ownership status from its JSON details."""
    return products.select("product_id", product_status("extend_info").alias("product_status"))


def click_actions(actions: DataFrame, start=None, end=None) -> DataFrame:
    """``(action_seq, city_id, product_id)`` of actions with a clicked product, filed from ``start`` to ``end``."""
    return actions_between(actions, start, end).where(F.col("click_product_id").isNotNull()).select(
        "action_seq", "city_id", F.col("click_product_id").alias("product_id")
    )


def group_concat_distinct(column) -> F.Column:
    """Aggregate: the distinct non-null values of a group, sorted and comma-joined (combines map-side)."""
    return F.array_join(F.array_sort(F.collect_set(column)), ",")


def clicks_with_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Product clicks in known cities with a known area, with the city's name and area."""
    dim = city_dimension(cities).where(F.col("area").isNotNull())
    clicks = click_actions(actions).where(F.col("city_id").isNotNull())
    return clicks.join(dim, "city_id", "inner").select("action_seq", "city_id", "city_name", "area", "product_id")


def area_product_clicks(city_clicks: DataFrame) -> DataFrame:
    """Clicks per ``(area, product_id)`` and the distinct ``id:name`` city labels, sorted and comma-joined."""
    label = concat_long_string("city_id", "city_name")
    return city_clicks.groupBy("area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        group_concat_distinct(label).alias("city_infos"),
    )


def clicks_with_product(area_clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Area product counts of known products, with name and ownership status."""
    dim = products.select("product_id", "product_name", product_status("extend_info").alias("product_status"))
    return area_clicks.join(dim, "product_id", "inner").select(
        "area", "product_id", "click_count", "city_infos", "product_name", "product_status"
    )


def area_top_products(product_clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked products per area (ties by smaller id) with area grade."""
    w = Window.partitionBy("area").orderBy(F.desc("click_count"), F.asc("product_id"))
    ranked = product_clicks.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "area", area_level("area").alias("area_level"), "rank", "product_id", "click_count", "city_infos",
        "product_name", "product_status",
    )


def area_top_products_daily(actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Per filed ``date`` and area, the ``k`` most clicked known products."""
    dim = city_dimension(cities).where(F.col("area").isNotNull()).select("city_id", "area")
    clicks = actions.where(F.col("click_product_id").isNotNull() & F.col("city_id").isNotNull())
    counts = (
        clicks.join(dim, "city_id", "inner")
        .groupBy("date", "area", F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    w = Window.partitionBy("date", "area").orderBy(F.desc("click_count"), F.asc("product_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("date", "area", "rank", "product_id", "click_count")


# The same result as DuckDB SQL over the raw tables as views, for the tests -------------------------

def _sql_with_actions(body: str) -> str:
    return ACTIONS_CTE + body


_SQL_LEVEL = """CASE area WHEN 'China North' THEN 'A Level' WHEN 'China East' THEN 'A Level'
  WHEN 'China South' THEN 'B Level' WHEN 'China Middle' THEN 'B Level'
  WHEN 'West North' THEN 'C Level' WHEN 'West South' THEN 'C Level' ELSE 'D Level' END"""
_SQL_STATUS = """CASE WHEN json_valid(extend_info) AND json_extract_string(extend_info, '$.product_status') = '0'
  THEN 'Self' ELSE 'Third Party' END"""

_CLICKS = """,
cities AS (SELECT city_id, city_name, trim(area) AS area FROM city_info),
clicks AS (
  SELECT a.action_seq, a.city_id, c.city_name, c.area, a.click_product_id AS product_id, a.date
  FROM actions a JOIN cities c ON a.city_id = c.city_id
  WHERE a.click_product_id IS NOT NULL AND c.area IS NOT NULL
),
area_clicks AS (
  SELECT area, product_id, count(*) AS click_count,
    array_to_string(list_sort(list_distinct(list(CAST(city_id AS VARCHAR) || ':' || city_name))), ',') AS city_infos
  FROM clicks GROUP BY 1, 2
),
products AS (SELECT product_id, product_name, """ + _SQL_STATUS + """ AS product_status FROM product_info)"""

AREA_LEVELS_SQL = "SELECT city_id, area, " + _SQL_LEVEL + " AS area_level FROM (SELECT city_id, trim(area) AS area FROM city_info)"
PRODUCT_STATUS_SQL = "SELECT product_id, " + _SQL_STATUS + " AS product_status FROM product_info"
CITY_DIMENSION_SQL = "SELECT city_id, city_name, trim(area) AS area FROM city_info"
CLICKS_WITH_CITY_SQL = _sql_with_actions(_CLICKS + "\nSELECT action_seq, city_id, city_name, area, product_id FROM clicks")
AREA_PRODUCT_CLICKS_SQL = _sql_with_actions(_CLICKS + "\nSELECT * FROM area_clicks")
CLICKS_WITH_PRODUCT_SQL = _sql_with_actions(_CLICKS + """
SELECT a.area, a.product_id, a.click_count, a.city_infos, p.product_name, p.product_status
FROM area_clicks a JOIN products p USING (product_id)""")
AREA_TOP_PRODUCTS_DAILY_SQL = _sql_with_actions(_CLICKS + """
SELECT date, area, CAST(row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, product_id) AS INTEGER) AS rank,
  product_id, click_count
FROM (SELECT date, area, product_id, count(*) AS click_count FROM clicks
      WHERE product_id IN (SELECT product_id FROM product_info) GROUP BY 1, 2, 3)
QUALIFY rank <= 3""")
