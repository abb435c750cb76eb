"""Incremental jobs end with exactly the batch result, whatever the file split, and survive restarts."""

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import categories, ingest, pages, products, sessions
from clickpulse.operators.ingest import normalize_actions
from clickpulse.plans.catalog import Tables
from clickpulse.sources.tables import AD_CLICK_LOG
from clickpulse.streaming import ads as stream_ads
from clickpulse.streaming import changes
from clickpulse.streaming import ingest as stream_ingest
from clickpulse.streaming import state as stream_state
from tests.builders import actions
from tests.compare import rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The odd action log cut into 6 files in random order, so copies of a row land in different files."""
    base = tmp_path_factory.mktemp("split")
    raw = Tables(spark, data_dir("odd")).raw("user_visit_action")
    staged = str(base / "staged")
    raw.repartition(6, F.rand(7)).write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    assert len(files) == 6
    return files


def _feed(files, into):
    os.makedirs(into, exist_ok=True)
    for f in files:
        shutil.copy(f, into)


def _run_in_two_parts(spark, files, base, start):
    """Stream the first half of the files, stop, add the rest, and restart from the checkpoint."""
    watched = os.path.join(base, "in")
    _feed(files[:3], watched)
    start(stream_ingest.action_stream(spark, watched, max_files_per_trigger=1)).awaitTermination()
    _feed(files[3:], watched)
    start(stream_ingest.action_stream(spark, watched, max_files_per_trigger=1)).awaitTermination()


def test_stream_ingest_equals_batch_ingest(spark, split_log, tmp_path):
    table, ck = str(tmp_path / "log"), str(tmp_path / "ck")

    def start(raw):
        return (raw.writeStream.foreachBatch(lambda b, i: stream_ingest.append_new_actions(b, i, table).unpersist())
                .option("checkpointLocation", ck).trigger(availableNow=True).start())

    _run_in_two_parts(spark, split_log, str(tmp_path), start)
    expected = Tables(spark, data_dir("odd")).actions
    assert rows_of(stream_ingest.read_typed_log(spark, table)) == rows_of(expected)


def test_session_summary_stream_equals_batch(spark, split_log, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    _run_in_two_parts(spark, split_log, str(tmp_path), lambda raw: stream_state.start_session_summary(raw, table, ck))
    expected = sessions.session_summary(Tables(spark, data_dir("odd")).actions)
    assert rows_of(stream_state.current_session_summary(spark, table)) == rows_of(expected)


def test_sessions_per_hour_stream_equals_batch(spark, split_log, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    _run_in_two_parts(spark, split_log, str(tmp_path), lambda raw: stream_state.start_sessions_per_hour(raw, table, ck))
    expected = sessions.sessions_per_hour(sessions.session_summary(Tables(spark, data_dir("odd")).actions))
    assert rows_of(stream_state.current_sessions_per_hour(spark, table)) == rows_of(expected)


def test_page_pair_state_holds_an_hour_at_most(spark, tmp_path):
    """A session of two days, made up for the test, is kept in entries of one hour."""
    rows = [{"session_id": "s", "page_id": i % 7 + 1, "action_time": f"2026-03-{1 + i // 480:02d} {i // 20 % 24}:{i % 20:02d}:00"} for i in range(960)]
    raw = actions(spark, rows)
    raw.write.parquet(str(tmp_path / "in"))
    table, ck = str(tmp_path / "pairs"), str(tmp_path / "ck")
    stream_state.start_page_pair_rates(stream_ingest.action_stream(spark, str(tmp_path / "in")), table, ck).awaitTermination()
    kept = spark.read.format("statestore").load(ck).selectExpr("value.groupState.rows AS rows").collect()
    assert len(kept) == 48 and all(len(json.loads(r.rows)) == 20 for r in kept)
    assert rows_of(stream_state.current_page_pair_rates(spark, table)) == rows_of(pages.page_pair_rates(normalize_actions(raw)))


def test_page_pair_state_is_shared_by_sessions(spark, tmp_path):
    """Made-up sessions of one hour: they share state entries, and each keeps its own page order when a late action arrives."""
    watched, table, ck = str(tmp_path / "in"), str(tmp_path / "pairs"), str(tmp_path / "ck")
    for first, minutes in ((0, (5, 45)), (1000, (25,))):
        rows = [{"session_id": f"s{i}" if i else "", "page_id": (i + m) % 6, "action_time": f"2026-03-01 10:{m}:00" if m > 9 else f"2026-03-01 10:0{m}:00",
                 "action_seq": first + 2 * i + (m > 9)} for i in range(200) for m in minutes]
        actions(spark, rows).coalesce(1).write.mode("append").parquet(watched)
        stream_state.start_page_pair_rates(stream_ingest.action_stream(spark, watched), table, ck).awaitTermination()
    kept = spark.read.format("statestore").load(ck).selectExpr("value.groupState.rows AS rows").collect()
    assert len(kept) <= stream_state.SESSION_GROUPS and sum(len(json.loads(r.rows)) for r in kept) == 600
    expected = pages.page_pair_rates(normalize_actions(spark.read.parquet(watched)))
    assert rows_of(stream_state.current_page_pair_rates(spark, table)) == rows_of(expected)


def test_page_pair_rates_stream_equals_batch(spark, split_log, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    _run_in_two_parts(spark, split_log, str(tmp_path), lambda raw: stream_state.start_page_pair_rates(raw, table, ck))
    expected = pages.page_pair_rates(Tables(spark, data_dir("odd")).actions)
    assert rows_of(stream_state.current_page_pair_rates(spark, table)) == rows_of(expected)


def test_area_product_clicks_stream_equals_batch(spark, split_log, tmp_path):
    t = Tables(spark, data_dir("odd"))
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    _run_in_two_parts(
        spark, split_log, str(tmp_path),
        lambda raw: stream_state.start_area_product_clicks(raw, t.cities, table, ck))
    expected = products.area_product_clicks(products.clicks_with_city(t.actions, t.cities))
    assert rows_of(stream_state.current_area_product_clicks(spark, table)) == rows_of(expected)


def test_daily_category_upsert_is_idempotent(spark, split_log, tmp_path):
    log, table = str(tmp_path / "log"), str(tmp_path / "metrics")
    batches = [spark.read.parquet(f) for f in split_log]
    for i, b in enumerate(batches):
        stream_ingest.merge_daily_category_metrics(b, i, log, table)
    # the same batch merged again, under a later batch number, changes nothing
    stream_ingest.merge_daily_category_metrics(batches[2], len(batches), log, table)
    expected = categories.category_metrics(Tables(spark, data_dir("odd")).actions, "date")
    got = stream_ingest.read_daily_category_metrics(spark, table)
    assert rows_of(got) == rows_of(expected.select(*got.columns))


def test_copies_with_an_unparseable_day_are_stored_once(spark, tmp_path):
    from tests.builders import actions

    # made-up rows: one with a malformed day text, delivered in two batches
    rows = [{"session_id": "s", "date": "2026-3-1", "action_time": "2026-03-01 10:00:00", "action_seq": 1},
            {"session_id": "s", "date": "2026-03-01", "action_time": "2026-03-01 10:00:01", "action_seq": 2}]
    batch = actions(spark, rows)
    log = str(tmp_path / "log")
    stream_ingest.append_new_actions(batch, 0, log).unpersist()
    stream_ingest.append_new_actions(batch, 1, log).unpersist()
    stored = stream_ingest.read_typed_log(spark, log)
    assert sorted(r.action_seq for r in stored.collect()) == [1, 2]


def test_snapshots_of_changes_give_the_same_result(spark, split_log, tmp_path):
    t = Tables(spark, data_dir("odd"))
    starts = {
        "summary": lambda raw, *to: stream_state.start_session_summary(raw, *to, fold_every=2),
        "pairs": lambda raw, *to: stream_state.start_page_pair_rates(raw, *to, fold_every=2),
    }
    for name, start in starts.items():
        table, ck = str(tmp_path / name), str(tmp_path / f"{name}-ck")
        _run_in_two_parts(spark, split_log, str(tmp_path / f"{name}-in"), lambda raw: start(raw, table, ck))
        assert changes.newest_snapshot(spark, table) == 5
    summary = stream_state.current_session_summary(spark, str(tmp_path / "summary"))
    assert rows_of(summary) == rows_of(sessions.session_summary(t.actions))
    pairs = stream_state.current_page_pair_rates(spark, str(tmp_path / "pairs"))
    assert rows_of(pairs) == rows_of(pages.page_pair_rates(t.actions))


def test_an_unfinished_snapshot_is_not_read(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "k long, delta long"
    for batch in range(3):
        changes.write_batch(spark.createDataFrame([(1, 1)], schema), table, batch)
    # a snapshot whose writing stopped before it was announced
    spark.createDataFrame([(1, 99, 1)], f"{schema}, batch_id long").write.parquet(f"{table}_folded/upto=1")
    assert changes.read_changes(spark, table, schema).agg(F.sum("delta")).first()[0] == 3
    changes.fold_changes(spark, table, schema, lambda c: changes.summed(c, ["k"]), 1)
    stored = changes.read_changes(spark, table, schema)
    assert stored.count() == 2 and stored.agg(F.sum("delta")).first()[0] == 3


def test_results_before_the_first_batch_are_empty(spark, tmp_path):
    nowhere = str(tmp_path / "none")
    for current in (stream_state.current_session_summary, stream_state.current_sessions_per_hour,
                    stream_state.current_page_pair_rates, stream_state.current_area_product_clicks,
                    stream_ads.current_ad_click_blacklist, stream_ads.current_ad_click_counts):
        assert current(spark, nowhere).count() == 0


def test_ad_clicks_count_once_in_any_batch(spark, tmp_path):
    # made-up clicks: user 1 reaches the limit of 3 on one day, user 2 only over two ads or two days
    day1, day2 = "2026-03-02", "2026-03-03"
    clicks = [(1, f"{day1} 9:00:00", 1, 7), (2, f"{day1} 23:59:59", 1, 7), (3, f"{day1} 10:00:00", 1, 7),
              (4, f"{day2} 10:00:00", 1, 7), (5, f"{day1} 10:00:00", 2, 7), (6, f"{day1} 10:00:00", 2, 7),
              (7, f"{day1} 10:00:00", 2, 8), (8, f"{day2} 10:00:00", 2, 7), (9, f"{day1} 10:00:60", 2, 7),
              (10, f"{day1} 10:00:00", None, 7), (11, f"{day1} 10:00:00", 2, None), (5, f"{day1} 10:00:00", 2, 7)]
    rows = [(*c, " china east", "Some Town") for c in clicks]
    watched = str(tmp_path / "in")
    for part in (rows[:2], rows[2:6], rows[6:]):
        spark.createDataFrame(part, AD_CLICK_LOG).coalesce(1).write.mode("append").parquet(watched)

    def stream():
        return stream_ingest.file_stream(spark, watched, AD_CLICK_LOG, 1)

    black, counts = str(tmp_path / "black"), str(tmp_path / "counts")
    stream_ads.start_ad_click_blacklist(stream(), black, black + "-ck", 3, fold_every=2).awaitTermination()
    stream_ads.start_ad_click_counts(stream(), counts, counts + "-ck", fold_every=2).awaitTermination()
    assert [(r.user_id, str(r.first_day), r.most_clicks)
            for r in stream_ads.current_ad_click_blacklist(spark, black).collect()] == [(1, day1, 3)]
    got = {(str(r.day), r.area, r.ad_id): (r.click_count, r.blocked_click_count)
           for r in stream_ads.current_ad_click_counts(spark, counts, 3).collect()}
    assert got == {(day1, "China East", 7): (3, 3), (day1, "China East", 8): (1, 0), (day2, "China East", 7): (1, 1)}


def test_stored_batches_are_not_kept_in_memory(spark, tmp_path):
    batch = actions(spark, [{"session_id": "s", "action_time": "2026-03-01 10:00:00"}])
    stored = stream_ingest.append_new_actions(batch, 0, str(tmp_path / "log"))
    assert not stored.storageLevel.useMemory and stored.count() == 1


def test_session_starts_are_kept_in_a_table(spark, tmp_path):
    """Made-up session whose earlier action arrives in the second batch."""
    watched, table = str(tmp_path / "in"), str(tmp_path / "t")
    for seq, time in ((1, "2026-03-01 10:00:00"), (2, "2026-03-01 9:59:00")):
        actions(spark, [{"session_id": "s", "action_seq": seq, "action_time": time}]).coalesce(1).write.mode("append").parquet(watched)
        stream = stream_ingest.action_stream(spark, watched)
        stream_state.start_sessions_per_hour(stream, table, str(tmp_path / "ck"), fold_every=2).awaitTermination()
    assert [(r.hour, r.session_count) for r in stream_state.current_sessions_per_hour(spark, table).collect()] == [(9, 1)]
    starts = spark.read.parquet(f"{table}_starts").orderBy("batch_id").collect()
    assert [(r.t, r.old) for r in starts] == [("2026-03-01 10:00:00", None), ("2026-03-01 09:59:00", "2026-03-01 10:00:00")]


def test_no_task_sorts_more_actions_than_its_share(spark, scratch, monkeypatch):
    # made-up actions of one day
    batch = actions(spark, [{"session_id": f"s{i}", "action_time": "2026-03-01 10:00:00", "click_category_id": i % 3} for i in range(90)])
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    stored = stream_ingest.new_actions(batch, f"{scratch}/log", 0)
    assert stored.rdd.getNumPartitions() == 9 and stored.count() == 90
    stream_ingest.merge_daily_category_metrics(batch, 0, f"{scratch}/log", f"{scratch}/metrics")
    found = stream_ingest.read_daily_category_metrics(spark, f"{scratch}/metrics")
    assert sorted((r.category_id, r.click_count) for r in found.collect()) == [(0, 30), (1, 30), (2, 30)]
