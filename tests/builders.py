"""Small raw tables built by the tests. All rows are made up for the tests."""

from clickpulse.sources.tables import RAW_SCHEMAS

ACTION_FIELDS = [f.name for f in RAW_SCHEMAS["user_visit_action"].fields]


def actions(spark, rows):
    """Raw action rows from dicts; missing columns are null, action_seq defaults to the position."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("action_seq", i + 1)
        r.setdefault("date", (r.get("action_time") or "2026-03-01")[:10])
        out.append(tuple(r.get(f) for f in ACTION_FIELDS))
    return spark.createDataFrame(out, RAW_SCHEMAS["user_visit_action"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])
