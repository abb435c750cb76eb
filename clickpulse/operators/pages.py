"""Page flow conversion.

Every action is a page view. ``page_transitions`` pairs consecutive pages of
a session in time order, an hour at a time, so that no session is too long for a task. The flow (a
parameter of a few pages) is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.numbers import half_up_ratio
from clickpulse.functions.parsing import time_text
from clickpulse.operators.ingest import ACTIONS_CTE

DEFAULT_FLOW = (1, 2, 3, 4, 5)


def _timed_views(actions: DataFrame) -> DataFrame:
    return actions.where(
        F.col("session_id").isNotNull() & F.col("page_id").isNotNull() & F.col("action_time").isNotNull()
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """Consecutive ``(from_page, to_page)`` per session, ordered by time then ``action_seq``.

    ``step`` is the later action's position (2, 3, ...). The first page is
    never paired with itself; equal consecutive pages do form a pair. Copies of
    an action count once.

    Each hour of a session is gathered and ordered on its own, so that a session
    holding a large share of the log is spread over many tasks. A small table
    with one row per session and hour gives every hour the number of actions
    before it and the page that precedes its first action.
    """
    view = F.struct("action_time", "action_seq", "page_id")
    # an hour is never null here; said before the grouping, both uses of it have the same plan and share one shuffle
    timed = _timed_views(actions).withColumn("_hour", F.substring(time_text("action_time"), 1, 13)).where(F.col("_hour").isNotNull())
    hours = timed.groupBy("session_id", "_hour").agg(F.sort_array(F.collect_set(view)).alias("_views"))
    across = Window.partitionBy("session_id").orderBy("_hour")
    edges = hours.select(
        "session_id", "_hour", F.size("_views").alias("_n"), F.element_at("_views", -1)["page_id"].alias("_last"),
    ).select(
        "session_id", "_hour",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(across).alias("_entry"),
    )
    steps = F.transform("_views", lambda v, i: F.struct(
        (F.col("_before") + i + 1).cast("int").alias("step"),
        F.when(i > 0, F.get("_views", i - 1)["page_id"]).otherwise(F.col("_entry")).alias("from_page"),
        v["page_id"].alias("to_page"),
    ))
    return hours.join(edges, ["session_id", "_hour"], "inner").select("session_id", F.inline(steps)).where(F.col("step") >= 2)


def hops(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """The flow's hops ``(hop, from_page, to_page)``; a repeated hop gives one row per position."""
    rows = [(i + 1, int(flow[i]), int(flow[i + 1])) for i in range(len(flow) - 1)]
    return spark.createDataFrame(rows, "hop int, from_page bigint, to_page bigint")


def start_page_views(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """One row: the flow's first page and the number of actions on it (non-null session); copies count once."""
    first = int(flow[0])
    return actions.where(F.col("session_id").isNotNull() & (F.col("page_id") == first)).agg(
        F.count_distinct("action_seq").alias("view_count")
    ).select(F.lit(first).cast("long").alias("page_id"), "view_count")


def page_pair_counts(transitions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Occurrences of each hop of the flow among the transitions, 0 when unseen.

    Pairs count wherever they occur, not only after the earlier hops.
    """
    spark = transitions.sparkSession
    flow_hops = hops(spark, flow)
    pairs = F.broadcast(flow_hops.select("from_page", "to_page").distinct())
    counts = (
        transitions.join(pairs, ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )
    return (
        flow_hops.join(counts, ["from_page", "to_page"], "left")
        .select("hop", "from_page", "to_page", F.coalesce("pair_count", F.lit(0)).cast("long").alias("pair_count"))
    )


def page_conversion(pair_counts: DataFrame, start_views: DataFrame) -> DataFrame:
    """Rate per hop: hop 1 over the start page views, each later hop over the previous hop.

    The start views enter as hop 0, so one ``lag`` over the flow's few hop
    rows yields every divisor.
    """
    start = start_views.select(
        F.lit(0).alias("hop"), F.lit(None).cast("long").alias("from_page"),
        F.col("page_id").alias("to_page"), F.col("view_count").alias("pair_count"),
    )
    chain = pair_counts.select("hop", "from_page", "to_page", "pair_count").unionByName(start)
    prev = F.lag("pair_count").over(Window.orderBy("hop"))
    return chain.select(
        "hop", "from_page", "to_page", "pair_count", half_up_ratio("pair_count", prev).alias("rate")
    ).where(F.col("hop") >= 1)


def funnel_strict_conversion(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Conversion per hop among the sessions that passed every earlier hop, beside the plain pair rates.

    A session passes a hop at its first such transition after the step at
    which it passed the hop before. So one walk through its transitions, of
    which only the flow's are gathered, tells how many hops it passed.
    ``strict_rate`` is null when nobody entered.
    """
    transitions = page_transitions(actions)
    viewed = _timed_views(actions).where(F.col("page_id") == int(flow[0])).select("session_id").distinct()
    entered = viewed.agg(F.count(F.lit(1)).alias("passed")).select(F.lit(0).alias("hop"), "passed")
    pages_ = F.array(*[F.lit(int(page)).cast("long") for page in flow])
    pairs = F.broadcast(hops(actions.sparkSession, flow).select("from_page", "to_page").distinct())
    found = transitions.join(pairs, ["from_page", "to_page"], "left_semi").groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "from_page", "to_page"))).alias("_steps"))

    def walk(passed: F.Column, step: F.Column) -> F.Column:
        is_next = (step["from_page"] == F.get(pages_, passed)) & (step["to_page"] == F.get(pages_, passed + 1))
        return F.when(is_next, passed + 1).otherwise(passed)

    reached = found.select(F.aggregate("_steps", F.lit(0), walk).alias("_passed"))
    passed = reached.agg(F.array(*[F.count_if(F.col("_passed") >= hop) for hop in range(1, len(flow))]).cast("array<bigint>").alias("_n"))
    counts = entered.unionByName(passed.select(F.posexplode("_n").alias("hop", "passed")).withColumn("hop", F.col("hop") + 1))
    # one row per hop
    strict = counts.select(
        "hop", F.lag("passed").over(Window.orderBy("hop")).alias("entered_sessions"), F.col("passed").alias("passed_sessions")
    )
    plain = page_conversion(page_pair_counts(transitions, flow), start_page_views(actions, flow))
    return plain.join(strict, "hop").select(
        "hop", "from_page", "to_page", "entered_sessions", "passed_sessions",
        half_up_ratio("passed_sessions", "entered_sessions").alias("strict_rate"), "pair_count", "rate",
    )


def page_pair_rates(actions: DataFrame) -> DataFrame:
    """Every observed transition with its count and share of the source page's timed views."""
    timed = actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())
    transitions = page_transitions(timed)
    pairs = transitions.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pair_count"))
    # counting action_seq (never null) makes both branches read the same columns, so Spark
    # computes the typed input once and reuses its shuffle
    views = timed.groupBy(F.col("page_id").alias("from_page")).agg(F.count("action_seq").alias("from_views"))
    return pairs.join(views, "from_page", "left").select(
        "from_page", "to_page", "pair_count",
        F.coalesce("from_views", F.lit(0)).cast("long").alias("from_views"),
        half_up_ratio("pair_count", "from_views").alias("rate"),
    )


def page_conversion_by_day(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Hop rates per day of session start: views and transitions of the sessions starting that day.

    Each session's start day and first-page views come from one aggregation
    (combined map-side); only the transitions that match a hop of the flow
    meet the per-session table. Copies of an action count once.
    """
    first = int(flow[0])
    starts = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.to_date(F.min("action_time")).alias("day"), F.size(F.collect_set(F.when(F.col("page_id") == first, F.col("action_seq")))).alias("views"))
        .where(F.col("day").isNotNull())
    )
    day_views = starts.groupBy("day").agg(F.sum("views").cast("long").alias("view_count"))
    flow_hops = hops(actions.sparkSession, flow)
    pairs = F.broadcast(flow_hops.select("from_page", "to_page").distinct())
    pair_counts = (
        page_transitions(actions)
        .join(pairs, ["from_page", "to_page"], "left_semi")
        .join(starts.select("session_id", "day"), "session_id", "inner")
        .groupBy("day", "from_page", "to_page").agg(F.count(F.lit(1)).alias("pair_count"))
    )
    hop_type = "array<struct<hop:int,from_page:bigint,to_page:bigint>>"
    hop_list = F.array(*[
        F.struct(F.lit(i + 1).alias("hop"), F.lit(int(flow[i])).cast("long").alias("from_page"),
                 F.lit(int(flow[i + 1])).cast("long").alias("to_page"))
        for i in range(len(flow) - 1)
    ]) if len(flow) > 1 else F.array().cast(hop_type)
    grid = day_views.select("day", "view_count", F.explode(hop_list).alias("h")).select(
        "day", "view_count", "h.hop", "h.from_page", "h.to_page"
    )
    counted = grid.join(pair_counts, ["day", "from_page", "to_page"], "left").withColumn(
        "pair_count", F.coalesce("pair_count", F.lit(0)).cast("long")
    )
    prev = F.lag("pair_count").over(Window.partitionBy("day").orderBy("hop"))
    divisor = F.when(F.col("hop") == 1, F.col("view_count")).otherwise(prev)
    return counted.select(
        "day", F.col("hop").cast("int").alias("hop"), "from_page", "to_page", "pair_count",
        half_up_ratio("pair_count", divisor).alias("rate"),
    )


def conversion_text(conversion: DataFrame) -> DataFrame:
    """Fold hop rates into one text ``from,to=rate|...`` in hop order (``null`` for a null rate)."""
    entry = F.concat(
        F.col("from_page").cast("string"), F.lit(","), F.col("to_page").cast("string"), F.lit("="),
        F.coalesce(F.col("rate").cast("string"), F.lit("null")),
    )
    folded = conversion.agg(F.array_sort(F.collect_list(F.struct("hop", entry.alias("e")))).alias("hs"))
    return folded.select(F.array_join(F.transform("hs", lambda h: h["e"]), "|").alias("convert_rate"))


# The same result as DuckDB SQL over the raw tables as views, for the tests, default flow 1,2,3,4,5 ---

def _sql_with_actions(body: str) -> str:
    return ACTIONS_CTE + body


_TRANSITIONS = """,
transitions AS (
  SELECT * FROM (
    SELECT session_id,
      CAST(row_number() OVER w AS INTEGER) AS step,
      lag(page_id) OVER w AS from_page, page_id AS to_page
    FROM actions
    WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_seq)
  ) WHERE step >= 2
),
hops AS (SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)) AS h(hop, from_page, to_page)),
pair_counts AS (
  SELECT CAST(h.hop AS INTEGER) AS hop, CAST(h.from_page AS BIGINT) AS from_page, CAST(h.to_page AS BIGINT) AS to_page,
    (SELECT count(*) FROM transitions t WHERE t.from_page = h.from_page AND t.to_page = h.to_page) AS pair_count
  FROM hops h
),
views AS (SELECT count(*) FILTER (WHERE page_id = 1) AS view_count FROM actions WHERE session_id IS NOT NULL)"""

PAGE_TRANSITIONS_SQL = _sql_with_actions(_TRANSITIONS + "\nSELECT * FROM transitions")
START_PAGE_VIEWS_SQL = _sql_with_actions(_TRANSITIONS + "\nSELECT CAST(1 AS BIGINT) AS page_id, view_count FROM views")
PAGE_PAIR_COUNTS_SQL = _sql_with_actions(_TRANSITIONS + "\nSELECT * FROM pair_counts")
PAGE_CONVERSION_SQL = _sql_with_actions(_TRANSITIONS + """
SELECT hop, from_page, to_page, pair_count,
  CASE WHEN d > 0 THEN CAST((200 * pair_count + d) // (2 * d) AS DOUBLE) / 100 END AS rate
FROM (
  SELECT *, CASE WHEN hop = 1 THEN (SELECT view_count FROM views) ELSE lag(pair_count) OVER (ORDER BY hop) END AS d
  FROM pair_counts
)""")
PAGE_PAIR_RATES_SQL = _sql_with_actions(_TRANSITIONS + """,
pairs AS (SELECT from_page, to_page, count(*) AS pair_count FROM transitions GROUP BY 1, 2),
page_views AS (
  SELECT page_id AS from_page, count(*) AS from_views FROM actions
  WHERE session_id IS NOT NULL AND action_time IS NOT NULL GROUP BY 1
)
SELECT p.from_page, p.to_page, p.pair_count, coalesce(v.from_views, 0) AS from_views,
  CASE WHEN v.from_views > 0 THEN CAST((200 * p.pair_count + v.from_views) // (2 * v.from_views) AS DOUBLE) / 100 END AS rate
FROM pairs p LEFT JOIN page_views v USING (from_page)""")


PAGE_CONVERSION_BY_DAY_SQL = _sql_with_actions(""",
starts AS (SELECT session_id, CAST(min(action_time) AS DATE) AS day FROM actions WHERE session_id IS NOT NULL GROUP BY 1),
located AS (SELECT a.*, s.day FROM actions a JOIN starts s USING (session_id) WHERE s.day IS NOT NULL),
transitions AS (
  SELECT * FROM (
    SELECT day, row_number() OVER w AS step, lag(page_id) OVER w AS from_page, page_id AS to_page
    FROM located WHERE page_id IS NOT NULL AND action_time IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_seq)
  ) WHERE step >= 2
),
views AS (SELECT day, count(*) FILTER (WHERE page_id = 1) AS view_count FROM located GROUP BY day),
hops AS (SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)) AS h(hop, from_page, to_page)),
grid AS (
  SELECT v.day, v.view_count, CAST(h.hop AS INTEGER) AS hop, CAST(h.from_page AS BIGINT) AS from_page,
    CAST(h.to_page AS BIGINT) AS to_page,
    (SELECT count(*) FROM transitions t WHERE t.day = v.day AND t.from_page = h.from_page AND t.to_page = h.to_page) AS pair_count
  FROM views v, hops h
)
SELECT day, hop, from_page, to_page, pair_count,
  CASE WHEN d > 0 THEN CAST((200 * pair_count + d) // (2 * d) AS DOUBLE) / 100 END AS rate
FROM (SELECT *, CASE WHEN hop = 1 THEN view_count ELSE lag(pair_count) OVER (PARTITION BY day ORDER BY hop) END AS d FROM grid)""")
