"""Search keyword rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from clickpulse.operators.ingest import ACTIONS_CTE

# Blank characters trimmed from both ends of a keyword.
EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def normalized_keyword(column: str = "search_keyword") -> F.Column:
    """Keyword with edge blanks trimmed and lower-cased, so case and padding never split one."""
    return F.lower(F.regexp_replace(F.col(column), EDGE_BLANKS, ""))


def top_search_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """Per day of ``action_time``: the ``k`` most searched keywords with searches and distinct sessions."""
    searches = (
        actions.where(F.col("search_keyword").isNotNull() & F.col("action_time").isNotNull())
        .select(F.to_date("action_time").alias("day"), normalized_keyword().alias("keyword"), "session_id")
        .where(F.col("keyword") != "")
    )
    counts = searches.groupBy("day", "keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
    )
    w = Window.partitionBy("day").orderBy(F.desc("searches"), F.asc("keyword"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "keyword", "searches", "sessions")


def _sql() -> str:
    return ACTIONS_CTE + """,
kw AS (
  SELECT CAST(action_time AS DATE) AS day,
    lower(regexp_replace(search_keyword, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS keyword, session_id
  FROM actions WHERE search_keyword IS NOT NULL AND action_time IS NOT NULL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY searches DESC, keyword) AS INTEGER) AS rank,
  keyword, searches, sessions
FROM (SELECT day, keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions FROM kw
      WHERE keyword <> '' GROUP BY 1, 2)
QUALIFY rank <= 10"""


# The same result as DuckDB SQL over the raw tables as views, for the tests, k = 10.
TOP_SEARCH_KEYWORDS_SQL = _sql()
