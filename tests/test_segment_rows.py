"""The sessions and actions that a task's user segment selects, row by row. All rows are made up for the tests."""

import json

import pytest

from clickpulse.plans import queries, reports
from tests.builders import actions, table

USERS = [
    # user_id, username, name, age, professional, city, sex
    (1, "a", "A", 20, "teacher", "Alba", "female"),
    (2, "b", "B", 40, "teacher", "Alba", "female"),
    (3, "c", "C", 41, "teacher", "Alba", "female"),
    (4, "d", "D", 30, "teacher", "Alba", "male"),
    (5, "e", "E", None, "teacher", "Alba", "female"),
]
ACTIONS = [
    # action_seq, session_id, user_id, action_time, search_keyword
    (1, "youngest", 1, "2026-03-02 7:05:09", "tea"),
    (2, "youngest", 1, "2026-03-02 07:06:00", None),
    (2, "youngest", 1, "2026-03-02 07:06:00", None),
    (3, "oldest", 2, "2026-03-03 23:59:59", "tea"),
    (4, "too old", 3, "2026-03-02 10:00:00", "tea"),
    (5, "other sex", 4, "2026-03-02 10:00:00", "tea"),
    (6, "no age", 5, "2026-03-02 10:00:00", "tea"),
    (7, "no user", None, "2026-03-02 10:00:00", "tea"),
    (8, "unknown user", 9, "2026-03-02 10:00:00", "tea"),
    (9, "early", 1, "2026-03-01 23:59:59", "tea"),
    (10, "late", 1, "2026-03-04 00:00:00", "tea"),
    (11, "other word", 1, "2026-03-02 10:00:00", "coffee"),
    (12, None, 1, "2026-03-02 10:00:00", "tea"),
]
FIELDS = ("action_seq", "session_id", "user_id", "action_time", "search_keyword")


@pytest.fixture
def folder(spark, scratch):
    segment = {"startDate": "2026-03-02", "endDate": "2026-03-03", "startAge": "20", "endAge": "40", "sex": "female", "keywords": "tea,milk"}
    param = json.dumps({key: [value] for key, value in segment.items()})
    tables = {
        "user_visit_action": actions(spark, [dict(zip(FIELDS, row, strict=True)) for row in ACTIONS]),
        "user_info": table(spark, "user_info", USERS),
        "task_info": spark.createDataFrame(
            [(1, "t", None, None, None, "session", None, param)],
            "task_id long, task_name string, create_time string, start_time string, finish_time string, "
            "task_type string, task_status string, task_param string",
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_segment_selects_its_sessions(spark, folder):
    found = queries.session_filter(spark, folder).collect()
    assert sorted(r.session_id for r in found) == ["oldest", "youngest"]


def test_segment_selects_each_action_once(spark, folder):
    found = queries.qualified_actions(spark, folder).collect()
    assert sorted((r.action_seq, r.session_id) for r in found) == [(1, "youngest"), (2, "youngest"), (3, "oldest")]


def test_detail_has_each_action_of_a_session_once(spark, folder):
    log = queries.qualified_actions(spark, folder)
    ids = spark.createDataFrame([("youngest",), ("youngest",), ("missing",), (None,)], "session_id string")
    found = reports.session_detail(log, ids).collect()
    assert [r.session_id for r in found] == ["youngest"] * 2
    assert sorted((str(r.action_time), r.search_keyword or "") for r in found) == [
        ("2026-03-02 07:05:09", "tea"),
        ("2026-03-02 07:06:00", ""),
    ]
