"""Stateful incremental jobs over a stream of raw action rows.

All jobs read the raw log as a file stream, type each row as the batch
ingest does and keep per-key state in Spark's state store, checkpointed with
the stream's progress, so a restart after a stop resumes without loss or
repeats. Results go to change tables (``changes.py``).

* Session summaries: copies dropped by ``action_seq``, then a streaming
  aggregation per ``session_id``.
* Hourly session starts: per session, the earliest time, kept in a change table
  instead of the state store; when a late row moves it, the old hour loses the
  session and the new hour gains it.
* Page-pair rates: per hour and group of sessions, their timed page views; a new
  row recomputes its session's pairs in the hour and emits the difference, so a
  late row between two others replaces their pair with two new ones. Readers pair
  the hours.
* Area product clicks: copies dropped by ``action_seq``, clicks joined to the
  fixed city table, then counted per area and product.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from clickpulse.functions.parsing import time_text
from clickpulse.functions.labels import concat_long_string
from clickpulse.functions.numbers import half_up_ratio
from clickpulse.operators.ingest import type_actions
from clickpulse.operators.products import city_dimension
from clickpulse.operators.sessions import SESSION_COLUMNS
from clickpulse.streaming.changes import FOLD_EVERY, fold_changes, latest_per_key, read_changes, summed, write_batch

# Version of each job's state layout; a new version starts a new checkpoint.
STATE_VERSIONS = {"session_summary": 2, "page_pair_rates": 3, "sessions_per_hour": 2}


def change_sink(updates: DataFrame, path: str, checkpoint: str, schema: str,
                fold: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Store each micro-batch's changes, and a snapshot of all of them every ``fold_every`` batches."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if batch_id % fold_every == fold_every - 1:
            fold_changes(batch.sparkSession, path, schema, fold, batch_id)

    return (
        updates.writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# session summaries ---------------------------------------------------------

def session_summary_updates(raw: DataFrame) -> DataFrame:
    """Streaming per-session summary; each trigger emits the sessions it changed.

    Copies are dropped by ``action_seq`` first (that state is spread evenly
    by the near-unique key), so each session keeps only counters, extremes
    and its distinct keywords and categories.
    """
    typed = type_actions(raw.dropDuplicates(["action_seq"])).where(F.col("session_id").isNotNull())
    agg = typed.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("steps"),
        F.collect_set("search_keyword").alias("kw"),
        F.collect_set("click_category_id").alias("cats"),
    )
    return agg.select(
        "session_id", "user_id", "start_time",
        F.timestamp_diff("SECOND", "start_time", "end_time").cast("long").alias("visit_length"),
        F.col("steps").cast("long").alias("step_length"),
        F.array_sort("kw").alias("search_keywords"),
        F.array_sort("cats").alias("click_category_ids"),
    )


SUMMARY_SCHEMA = (
    "session_id string, user_id long, start_time timestamp_ntz, visit_length long, step_length long, "
    "search_keywords array<string>, click_category_ids array<long>"
)


def start_session_summary(raw: DataFrame, path: str, checkpoint: str, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    return change_sink(session_summary_updates(raw), path, checkpoint, SUMMARY_SCHEMA,
                       lambda changes: latest_per_key(changes, ["session_id"]), fold_every)


def current_session_summary(spark: SparkSession, path: str) -> DataFrame:
    changes = read_changes(spark, path, SUMMARY_SCHEMA)
    return latest_per_key(changes, ["session_id"]).select(*SESSION_COLUMNS)


# hourly session starts -------------------------------------------------------

HOUR_DELTA_SCHEMA = "day string, hour int, delta long"
START_SCHEMA = "session_id string, t string, old string"


def _earliest(starts: DataFrame) -> DataFrame:
    """The earliest known start of every session."""
    return starts.groupBy("session_id").agg(F.min("t").alias("t")).withColumn("old", F.lit(None).cast("string"))


def session_start_moves(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Sessions of a batch of raw rows that start earlier than ``known``, or are new: ``t`` is the new start, ``old`` the former."""
    timed = type_actions(batch).where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())
    starts = timed.groupBy("session_id").agg(F.min(time_text("action_time")).alias("t"))
    former = _earliest(known).select("session_id", F.col("t").alias("old"))
    return starts.join(former, "session_id", "left").where(F.col("old").isNull() | (F.col("t") < F.col("old")))


def start_sessions_per_hour(raw: DataFrame, path: str, checkpoint: str, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep hourly counts in ``path`` and every session's start in ``<path>_starts``, both as change tables.

    A batch only compares its sessions with the starts that earlier batches
    stored, so one that is run again stores the same rows.
    """
    starts = f"{path}_starts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_changes(spark, starts, START_SCHEMA, before=batch_id).where(F.col("batch_id") < batch_id)
        write_batch(session_start_moves(batch, known), starts, batch_id)
        moved = read_changes(spark, starts, START_SCHEMA, before=batch_id).where(F.col("batch_id") == batch_id)
        places = F.explode(F.array(F.struct(F.col("t").alias("at"), F.lit(1).alias("n")), F.struct(F.col("old").alias("at"), F.lit(-1).alias("n"))))
        deltas = moved.select(places.alias("p")).where(F.col("p.at").isNotNull()).select(
            F.substring("p.at", 1, 10).alias("day"), F.substring("p.at", 12, 2).cast("int").alias("hour"), F.col("p.n").cast("long").alias("delta"))
        write_batch(summed(deltas, ["day", "hour"]), path, batch_id)
        if batch_id % fold_every == fold_every - 1:
            fold_changes(spark, starts, START_SCHEMA, _earliest, batch_id)
            fold_changes(spark, path, HOUR_DELTA_SCHEMA, lambda changes: summed(changes, ["day", "hour"]), batch_id)

    return raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_sessions_per_hour(spark: SparkSession, path: str) -> DataFrame:
    changes = read_changes(spark, path, HOUR_DELTA_SCHEMA)
    counts = changes.groupBy("day", "hour").agg(F.sum("delta").alias("session_count"))
    return counts.where(F.col("session_count") > 0).select(
        F.to_date("day").alias("day"), F.col("hour").cast("int").alias("hour"),
        F.col("session_count").cast("long").alias("session_count"),
    )


# page-pair rates ---------------------------------------------------------------

# Parts into which an hour's sessions are dealt, each with a state entry of its own.
SESSION_GROUPS = 32
PAIR_CHANGE_SCHEMA = "kind string, a long, b long, delta long, session_id string, hour string"


def page_pair_moves(raw: DataFrame) -> DataFrame:
    """Streaming changes of page pairs and page views, an hour of some sessions at a time.

    ``pair`` and ``view`` rows are deltas of counts. An ``edge`` row has the first
    (``a``) and last page (``b``) of an hour of a session, by which readers pair the
    hours. So the state of a session of any length holds an hour in each entry.
    Sessions share their entries (``SESSION_GROUPS`` for each hour), as a call of
    Python for every session and hour takes far longer than its few rows.
    """
    typed = type_actions(raw).where(
        F.col("session_id").isNotNull() & F.col("action_time").isNotNull() & F.col("page_id").isNotNull())
    text = time_text("action_time")
    timed = typed.select(
        F.pmod(F.xxhash64("session_id"), F.lit(SESSION_GROUPS)).alias("sessions"), F.substring(text, 1, 13).alias("hour"),
        "session_id", "action_seq", F.substring(text, 15, 5).alias("t"), "page_id")

    # defined here so that they are shipped to the workers with the plan
    def pages_in_order(views: dict) -> list:
        return [page for _, _, page in sorted((t, seq, page) for seq, (t, page) in views.items())]

    def pair_moves(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known, session = defaultdict(dict), None
        for named, seq, t, page in json.loads(state.get[0]) if state.exists else []:
            # only the first row of a session names it
            session = session if named is None else named
            known[session][seq] = (t, page)
        before, counts = {}, Counter()
        for pdf in batches:
            for session, seq, t, page in zip(*(pdf[c].tolist() for c in ("session_id", "action_seq", "t", "page_id"))):
                views = known[session]
                if seq not in views:
                    if session not in before:
                        before[session] = pages_in_order(views)
                    views[seq] = (t, page)
                    counts["view", page, None] += 1
        if not before:
            return
        edges = []
        for session, old in before.items():
            new = pages_in_order(known[session])
            counts.update(("pair", *pair) for pair in zip(new, new[1:]))
            counts.subtract(("pair", *pair) for pair in zip(old, old[1:]))
            if not old or (old[0], old[-1]) != (new[0], new[-1]):
                edges.append(("edge", new[0], new[-1], 0, session, key[1]))
        state.update((json.dumps([
            (None if i else session, seq, *view) for session, views in known.items() for i, (seq, view) in enumerate(views.items())
        ], separators=(",", ":")),))
        moves = [(*change, n, None, None) for change, n in counts.items() if n]
        yield pd.DataFrame(moves + edges, columns=["kind", "a", "b", "delta", "session_id", "hour"], dtype=object)

    return timed.groupBy("sessions", "hour").applyInPandasWithState(
        pair_moves, PAIR_CHANGE_SCHEMA, "rows string", "update", GroupStateTimeout.NoTimeout
    )


def _folded_pairs(changes: DataFrame) -> DataFrame:
    """Counts added up, and the newest edge of every hour of a session."""
    edges = latest_per_key(changes.where(F.col("kind") == "edge"), ["session_id", "hour"])
    return summed(changes.where(F.col("kind") != "edge"), ["kind", "a", "b"]).unionByName(edges, allowMissingColumns=True)


def start_page_pair_rates(raw: DataFrame, path: str, checkpoint: str, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    return change_sink(page_pair_moves(raw), path, checkpoint, PAIR_CHANGE_SCHEMA, _folded_pairs, fold_every)


def current_page_pair_rates(spark: SparkSession, path: str) -> DataFrame:
    changes = _folded_pairs(read_changes(spark, path, PAIR_CHANGE_SCHEMA))
    # The last page of an hour is followed by the first page of the session's next hour.
    earlier = F.lag("b").over(Window.partitionBy("session_id").orderBy("hour"))
    across = changes.where(F.col("kind") == "edge").select(earlier.alias("a"), F.col("a").alias("b"), F.lit(1).cast("long").alias("delta"))
    inside = changes.where(F.col("kind") == "pair").select("a", "b", "delta")
    pairs = (
        inside.unionByName(across.where(F.col("a").isNotNull())).groupBy(F.col("a").alias("from_page"), F.col("b").alias("to_page"))
        .agg(F.sum("delta").alias("pair_count")).where(F.col("pair_count") > 0)
    )
    views = changes.where(F.col("kind") == "view").groupBy(F.col("a").alias("from_page")).agg(
        F.sum("delta").alias("from_views"))
    return pairs.join(views, "from_page", "left").select(
        "from_page", "to_page", F.col("pair_count").cast("long"),
        F.coalesce("from_views", F.lit(0)).cast("long").alias("from_views"),
        half_up_ratio("pair_count", "from_views").alias("rate"),
    )


# area product clicks ------------------------------------------------------------

def area_click_updates(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Streaming clicks per area and product with the distinct city labels; copies count once."""
    clicks = raw.where(F.col("click_product_id").isNotNull() & F.col("city_id").isNotNull()).dropDuplicates(
        ["action_seq"])
    dim = city_dimension(cities).where(F.col("area").isNotNull())
    joined = clicks.join(dim, "city_id", "inner")
    return joined.groupBy("area", F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"),
        F.collect_set(concat_long_string("city_id", "city_name")).alias("labels"),
    ).select(
        "area", "product_id", F.col("click_count").cast("long"),
        F.array_join(F.array_sort("labels"), ",").alias("city_infos"),
    )


AREA_CLICK_SCHEMA = "area string, product_id long, click_count long, city_infos string"


def start_area_product_clicks(raw: DataFrame, cities: DataFrame, path: str, checkpoint: str,
                              fold_every: int = FOLD_EVERY) -> StreamingQuery:
    return change_sink(area_click_updates(raw, cities), path, checkpoint, AREA_CLICK_SCHEMA,
                       lambda changes: latest_per_key(changes, ["area", "product_id"]), fold_every)


def current_area_product_clicks(spark: SparkSession, path: str) -> DataFrame:
    changes = read_changes(spark, path, AREA_CLICK_SCHEMA)
    return latest_per_key(changes, ["area", "product_id"]).select("area", "product_id", "click_count", "city_infos")
