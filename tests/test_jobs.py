"""Jobs on hand-built rows: bucket edges, lists, hops, periods, quotas, sampling and skewed joins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import pages, sessions, skew, users
from clickpulse.operators.filters import filter_sessions
from clickpulse.operators.ingest import normalize_actions, normalize_activity, registrations, type_actions
from clickpulse.operators.sampling import hourly_quota, sample_sessions
from clickpulse.functions.parsing import parse_time
from tests.builders import actions, table
from tests.compare import rows_of


def _sessions_with(spark, visit_lengths=(), step_lengths=()):
    rows = []
    for i, v in enumerate(visit_lengths):
        rows.append((f"v{i}", 1, dt.datetime(2026, 3, 1), v, 1, [], []))
    for i, s in enumerate(step_lengths):
        rows.append((f"s{i}", 1, dt.datetime(2026, 3, 1), 0, s, [], []))
    return spark.createDataFrame(
        rows, "session_id string, user_id long, start_time timestamp_ntz, visit_length long, step_length long, "
              "search_keywords array<string>, click_category_ids array<long>")


def test_duration_bucket_edges(spark):
    edges = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    got = {(r.measure, r.bucket): r.session_count for r in sessions.session_buckets(_sessions_with(spark, edges)).collect()}
    visit = [got[("visit", b)] for b, _, _ in sessions.VISIT_BUCKETS]
    assert visit == [2, 2, 2, 2, 2, 2, 2, 2, 1]


def test_step_bucket_edges(spark):
    edges = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    got = {(r.measure, r.bucket): r.session_count for r in sessions.session_buckets(_sessions_with(spark, (), edges)).collect()}
    assert [got[("step", b)] for b, _, _ in sessions.STEP_BUCKETS] == [2, 2, 2, 2, 2, 1]


def test_session_stats_of_nothing_has_null_shares(spark):
    row = sessions.session_stats(_sessions_with(spark)).first()
    assert row.session_count == 0 and row.visit_length_1s_3s_ratio is None


def test_lists_keep_keywords_and_categories_apart(spark):
    raw = actions(spark, [
        {"session_id": "s", "user_id": 1, "action_time": "2026-03-01 10:00:00", "click_category_id": 11},
        {"session_id": "s", "user_id": 1, "action_time": "2026-03-01 10:00:01", "click_category_id": 1},
        {"session_id": "s", "user_id": 1, "action_time": "2026-03-01 10:00:02"},
        {"session_id": "s", "user_id": 2, "action_time": "2026-03-01 10:00:03", "search_keyword": "tea pot"},
        {"session_id": "s", "action_time": "2026-03-01 10:00:04", "search_keyword": "tea"},
        {"session_id": "s", "action_time": None, "search_keyword": "  "},
    ])
    s = sessions.session_summary(normalize_actions(raw)).first()
    assert s.click_category_ids == [1, 11]
    assert s.search_keywords == ["tea", "tea pot"]
    assert s.user_id == 1 and s.step_length == 6 and s.visit_length == 4
    with_user = s.asDict() | {"age": 30, "professional": "p", "city": "c", "sex": "male"}
    df = spark.createDataFrame([with_user], sessions.session_with_users(
        sessions.session_summary(normalize_actions(raw)),
        table(spark, "user_info", [(1, "u", "n", 30, "p", "c", "male")])).schema)
    assert filter_sessions(df, keywords=["tea"]).count() == 1
    assert filter_sessions(df, keywords=["Tea"]).count() == 0
    assert filter_sessions(df, category_ids=[11]).count() == 1
    # only one age bound: no age filter
    assert filter_sessions(df, start_age=50).count() == 1
    assert filter_sessions(df, start_age=40, end_age=50).count() == 0


def test_hops_count_everywhere_and_never_pair_first_page_with_itself(spark):
    rows = []
    for sid, pages_ in [("a", [1, 2, 3]), ("b", [2, 3]), ("c", [1])]:
        for i, p in enumerate(pages_):
            rows.append({"session_id": sid, "page_id": p, "action_time": f"2026-03-01 10:00:0{i}"})
    acts = normalize_actions(actions(spark, rows))
    flow = [1, 2, 3, 4]
    counts = pages.page_pair_counts(pages.page_transitions(acts), flow)
    conv = pages.page_conversion(counts, pages.start_page_views(acts, flow)).orderBy("hop").collect()
    assert [r.pair_count for r in conv] == [1, 2, 0]
    assert [r.rate for r in conv] == [0.5, 2.0, 0.0]
    text = pages.conversion_text(pages.page_conversion(counts, pages.start_page_views(acts, flow))).first()[0]
    assert text == "1,2=0.5|2,3=2.0|3,4=0.0"
    self_hop = pages.page_pair_counts(pages.page_transitions(normalize_actions(actions(spark, [
        {"session_id": "x", "page_id": 1, "action_time": "2026-03-01 10:00:00"},
        {"session_id": "x", "page_id": 2, "action_time": "2026-03-01 10:00:01"}]))), [1, 1]).first()
    assert self_hop.pair_count == 0


def test_same_second_actions_follow_action_seq(spark):
    rows = [{"session_id": "x", "page_id": p, "action_time": "2026-03-01 10:00:00", "action_seq": seq}
            for p, seq in [(7, 30), (5, 10), (6, 20)]]
    got = pages.page_transitions(normalize_actions(actions(spark, rows))).orderBy("step").collect()
    assert [(r.from_page, r.to_page) for r in got] == [(5, 6), (6, 7)]


def test_period_end_day_is_inclusive_and_first_week(spark):
    log = table(spark, "user_action_log", [
        (1, 7, "2026-03-30 23:59:59", 0, 0.0),
        (2, 7, "2026-03-31 00:00:00", 0, 0.0),
        (3, 8, "2016-10-11 18:06:24", 0, 0.0),
        (4, 8, "2016-10-11 18:06:25", 1, 2.5),
        (5, 8, "2016-10-17 23:59:59", 1, None),
        (6, 8, "2016-10-18 00:00:00", 1, 9.0),
        (6, 8, "2016-10-18 00:00:00", 1, 9.0),
    ])
    act = normalize_activity(log)
    assert users.period_actions(act, "2026-03-16", "2026-03-30").count() == 1
    regs = registrations(table(spark, "user_base_info", [(8, "eight", "2016-10-11 18:06:25"), (8, "late", "2016-10-12 1:00:00")]))
    cohort = users.cohort_first_week_actions(users.activity_with_users(act, regs), "2016-10-11", "2016-10-11")
    assert sorted(r.log_id for r in cohort.collect()) == [4, 5]
    assert users.top_new_users_by_spend(cohort).first().spend == 2.5


def test_registration_keeps_earliest_valid_time(spark):
    regs = registrations(table(spark, "user_base_info", [
        (1, "b", "2026-01-02 10:00:00"), (1, "a", "2026-01-02 10:00:00"), (1, "z", "2026-01-01 9:00:00"),
        (1, "y", "junk"), (2, "q", None), (2, "p", None), (3, "c", "2026-01-03 10:00:00"),
        (3, "c", "2026-01-03 10:00:00"),
    ]))
    got = {r.user_id: (r.username, r.regist_time) for r in regs.collect()}
    assert got == {1: ("z", dt.datetime(2026, 1, 1, 9)), 2: ("p", None), 3: ("c", dt.datetime(2026, 1, 3, 10))}


def _hour_sessions(spark, counts_by_hour):
    rows = []
    for (day, hour), n in counts_by_hour.items():
        for i in range(n):
            rows.append((f"{day}-{hour}-{i}", dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour, seconds=i % 60)))
    return spark.createDataFrame(rows, "session_id string, start_time timestamp_ntz").withColumns({
        "search_keywords": F.array().cast("array<string>"), "click_category_ids": F.array().cast("array<bigint>")})


def test_hourly_quota_is_proportional_with_integer_arithmetic(spark):
    s = _hour_sessions(spark, {("2026-03-01", 10): 290, ("2026-03-01", 11): 210})
    got = {r.hour: r.quota for r in hourly_quota(sessions.sessions_per_hour(s), 100).collect()}
    assert got == {10: 58, 11: 42}


def test_sample_takes_exact_quota_and_ignores_partitioning(spark):
    s = _hour_sessions(spark, {("2026-03-01", 10): 29, ("2026-03-01", 11): 50, ("2026-03-02", 3): 21})
    quota = {(r.day, r.hour): r.quota for r in hourly_quota(sessions.sessions_per_hour(s), 40).collect()}
    one = sample_sessions(s.coalesce(1), 40, seed=5)
    many = sample_sessions(s.repartition(8), 40, seed=5)
    assert rows_of(one) == rows_of(many)
    got = one.groupBy(F.to_date("start_time").alias("day"), F.hour("start_time").alias("hour")).count().collect()
    assert {(r.day, r.hour): r["count"] for r in got} == {k: v for k, v in quota.items() if v}
    assert one.select("session_id").distinct().count() == one.count()
    assert rows_of(sample_sessions(s, 40, seed=6)) != rows_of(one)
    empty = s.where(F.lit(False))
    assert sample_sessions(empty, 40).count() == 0 and hourly_quota(sessions.sessions_per_hour(empty)).count() == 0


def test_skewed_joins_agree(spark):
    # one user owns 90% of the sessions, one hot user is missing from the user table
    rows = [(f"s{i}", 1 if i % 10 else (i % 7) + 2) for i in range(400)] + [("m1", 99), ("m2", 99), ("n", None)]
    fact = spark.createDataFrame(rows, "session_id string, user_id long")
    dim = spark.createDataFrame([(u, f"name{u}") for u in range(1, 9)], "user_id long, name string")
    plain = fact.join(dim, "user_id")
    hot = spark.createDataFrame([(1,), (99,)], "user_id long")
    for other in (skew.broadcast_join(fact, dim, "user_id"), skew.salted_join(fact, dim, "user_id", "session_id", 16),
                  skew.skew_split_join(fact, dim, "user_id", "session_id", hot, 16),
                  skew.broadcast_join(fact, dim, "user_id", slice_rows=3)):
        assert rows_of(other.select(*plain.columns)) == rows_of(plain)
    counted = skew.salted_count(fact, "user_id", "session_id", salts=7)
    assert rows_of(counted) == rows_of(fact.where("user_id is not null").groupBy("user_id").agg(F.count("*").alias("count")))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_long_sessions_keep_their_order_across_hours(spark, zone):
    # one made-up session of 3,000 actions over four hours of a night in which Berlin's clocks skip one
    rows = []
    for i in range(3000):
        sec = (i * 7) % 14400
        rows.append({"session_id": "long", "page_id": (i * 13) % 50 + 1, "action_seq": 10_000 - i,
                     "action_time": f"2026-03-29 {sec // 3600}:{(sec // 60) % 60:02d}:{sec % 60:02d}"})
    ordered = sorted(rows, key=lambda r: (int(r["action_time"][11:].split(":")[0]), r["action_time"][-5:], r["action_seq"]))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = pages.page_transitions(normalize_actions(actions(spark, rows))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = {(i + 2, a["page_id"], b["page_id"]) for i, (a, b) in enumerate(zip(ordered, ordered[1:]))}
    assert {(r.step, r.from_page, r.to_page) for r in got} == expected and len(got) == 2999


def test_strict_funnel_counts_sessions_that_passed_all_hops(spark):
    visits = {"all": [1, 2, 3, 4, 5], "gap": [1, 2, 9, 2, 3], "late": [2, 3, 1, 2], "none": [4, 5], "twice": [1, 2, 1, 2, 3]}
    rows = [{"session_id": s, "page_id": p, "action_seq": 100 * n + i, "action_time": f"2026-03-01 10:00:{i:02d}"}
            for n, (s, flow) in enumerate(visits.items()) for i, p in enumerate(flow)]
    got = pages.funnel_strict_conversion(normalize_actions(actions(spark, rows))).orderBy("hop").collect()
    assert [(r.entered_sessions, r.passed_sessions, r.strict_rate) for r in got] == [
        (4, 4, 1.0), (4, 3, 0.75), (3, 1, 0.33), (1, 1, 1.0)]
    assert [r.pair_count for r in got] == [5, 4, 1, 2]


def test_impossible_times_and_trailing_line_breaks_are_null(spark):
    texts = ["2026-03-01 10:05:59", "2026-03-01 10:05:60", "2026-03-01 10:60:00", "2026-03-01 10:05:59\n", "2026-03-01 24:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t").alias("t")).collect()
    assert [r.t is not None for r in got] == [True, False, False, False, False]


def test_session_time_columns(spark):
    s = spark.createDataFrame([(dt.datetime(2016, 10, 1, 7, 5, 9),), (None,)], "start_time timestamp_ntz")
    got = sessions.session_time_columns(s).collect()
    assert (got[0].hour_key, got[0].start_time_text) == ("2016-10-01_07", "2016-10-01 07:05:09")
    assert got[1].hour_key is None


def test_category_metrics_equal_joined_separate_counts(spark):
    from clickpulse.operators import categories
    from clickpulse.plans.catalog import Tables
    from tests.conftest import data_dir

    acts = Tables(spark, data_dir("odd")).actions
    joined = (
        categories.touched_categories(acts)
        .join(categories.category_click_counts(acts), "category_id", "left")
        .join(categories.category_order_counts(acts), "category_id", "left")
        .join(categories.category_pay_counts(acts), "category_id", "left")
        .fillna(0)
        .select("category_id", "click_count", "order_count", "pay_count")
    )
    assert rows_of(categories.category_metrics(acts)) == rows_of(joined)


def test_copies_of_an_action_make_no_page_pairs(spark):
    # made-up session: pages 1, 2, 3 over two hours, every row delivered twice
    rows = [{"session_id": "s", "page_id": p, "action_seq": p, "action_time": f"2026-03-01 {8 + p // 2}:0{p}:00"} for p in (1, 2, 3)]
    delivered = type_actions(actions(spark, rows + rows))
    assert [tuple(r) for r in pages.page_transitions(delivered).orderBy("step").collect()] == [("s", 2, 1, 2), ("s", 3, 2, 3)]
    assert pages.start_page_views(delivered, (1, 2, 3)).first().view_count == 1
    strict = pages.funnel_strict_conversion(delivered, (1, 2, 3)).orderBy("hop").collect()
    assert [(r.entered_sessions, r.passed_sessions, r.pair_count) for r in strict] == [(1, 1, 1), (1, 1, 1)]
    assert [(r.hop, r.pair_count, r.rate) for r in pages.page_conversion_by_day(delivered, (1, 2, 3)).orderBy("hop").collect()] == [(1, 1, 1.0), (2, 1, 1.0)]
