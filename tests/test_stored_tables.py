"""Tables that are stored once for many jobs: what later jobs no longer have to do, and reruns. Rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.operators import session_facts, sessions, users
from clickpulse.plans import queries
from clickpulse.plans.catalog import Tables
from clickpulse.sources.json_lines import judged_lines, load_json_lines
from clickpulse.streaming import totals
from tests.compare import rows_of
from tests.conftest import data_dir
from tests.test_plans import plan_of


def test_session_jobs_on_the_stored_log_do_not_shuffle_it(spark, scratch):
    tables = Tables(spark, data_dir("odd"))
    for run in range(2):
        session_facts.store_actions_by_session(tables.raw("user_visit_action"), "stored_actions", f"{scratch}/actions", buckets=4)
        facts = session_facts.build_session_facts(spark, "stored_actions", "stored_facts", f"{scratch}/facts", buckets=4)
    stored = spark.table("stored_actions")
    for job in (sessions.session_summary(stored), session_facts.session_facts(stored), stored.join(facts, "session_id")):
        assert "hashpartitioning" not in plan_of(job)
    assert rows_of(sessions.session_summary(stored)) == rows_of(queries.session_summary(spark, data_dir("odd")))
    one = stored.select("session_id").first().session_id
    found = session_facts.actions_of_sessions(stored, [one])
    # The plan names the buckets only for a scan that keeps them apart; others skip the same files.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        assert "SelectedBucketsCount: 1 out of 4" in plan_of(session_facts.actions_of_sessions(stored, [one]))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert rows_of(found) == rows_of(tables.actions.where(F.col("session_id") == one).select(found.columns))
    assert facts.count() == facts.select("session_id").distinct().count()


def test_period_figures_come_from_two_totals(spark, scratch):
    tables = Tables(spark, data_dir("odd"))
    parts = tables.raw("user_action_log").randomSplit([1.0, 1.0, 1.0], seed=4)
    for batch, part in enumerate(parts):
        totals.add_activity(part, batch, scratch)
    # The last batch again, as after a failure, and all rows delivered once more.
    totals.add_activity(parts[2], 2, scratch)
    totals.add_activity(tables.raw("user_action_log"), 3, scratch)
    for start, end in ((1, 15), (16, 30), (7, 7)):
        period = dt.date(2026, 3, start), dt.date(2026, 3, end)
        delta = users.period_delta(tables.activity, period, (dt.date(2020, 1, 1), dt.date(2020, 1, 1)))
        found = totals.period_totals(spark, scratch, *period)
        assert rows_of(found.select("user_id", "visits", "spend")) == rows_of(delta.select("user_id", "visits_current", "spend_current"))
        assert "user_action_log" not in plan_of(found)


def test_json_lines_are_loaded_or_quarantined(spark, scratch):
    lines = {
        '{"id": 1, "name": "a", "money": 2.5}': (1, "a", 2.5),
        '{"id": 2, "money": 3, "more": [1]}': (2, None, 3.0),
        '{"id": 3, "name": null, "money": null}': (3, None, None),
        '{"id": 4, "name": "a"': "not_json",
        "[1]": "not_json",
        "": "not_json",
        '{"id": 5} {"id": 6}': "not_json",
        '{"id": 5},0': "not_json",
        '{"name": "a"}': "bad_field",
        '{"id": null}': "bad_field",
        '{"id": "7"}': "bad_field",
        '{"id": 1.5}': "bad_field",
        '{"id": 8, "name": 8}': "bad_field",
        '{"id": 9, "money": "9"}': "bad_field",
    }
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    schema = spark.createDataFrame([], "id long, name string, money double").schema
    for _ in range(2):
        good, bad = load_json_lines(spark, f"{scratch}/lines", schema, f"{scratch}/good", f"{scratch}/bad", ("id",))
    assert {(r.id, r.name, r.money) for r in good.collect()} == {x for x in lines.values() if isinstance(x, tuple)}
    assert {r.bad_line: r.reason for r in bad.collect()} == {k: x for k, x in lines.items() if isinstance(x, str)}
    assert good.count() + bad.count() == len(lines) and bad.where("source_file is null").count() == 0


def test_json_lines_are_parsed_once(spark, scratch):
    spark.createDataFrame([('{"id": 1}',)], "value string").write.text(f"{scratch}/lines")
    schema = spark.createDataFrame([], "id long, name string").schema
    good = judged_lines(spark, f"{scratch}/lines", schema, ("id",)).where("reason is null").select("value.*")
    assert plan_of(good).lower().replace("_", "").count("parsejson") == 1


def test_stored_tables_hold_all_rows_and_keep_sessions_together(spark):
    folder = data_dir("odd")
    stored, plain = queries.stored_tables(spark, folder), Tables(spark, folder)
    for name in ("actions", "activity"):
        expected = getattr(plain, name)
        assert rows_of(getattr(stored, name).select(*expected.columns)) == rows_of(expected)
    days = ("2026-03-03", "2026-03-17")
    expected = plain.activity_in(*days)
    assert rows_of(stored.activity_in(*days).select(*expected.columns)) == rows_of(expected)
    summary = sessions.session_summary(stored.session_actions_in(*days))
    assert "Exchange" not in plan_of(summary)
    assert rows_of(summary) == rows_of(sessions.session_summary(plain.session_actions_in(*days)))
