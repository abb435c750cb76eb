"""Parsing of the raw text columns.

The raw log stores times, dates and id lists as text. These expressions type
them without ever raising: text that does not parse becomes null, so a single
bad row cannot fail a job that runs over billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Times are written yyyy-MM-dd H:mm:ss without a zone; the hour may have one or two digits.
# \z is the very end: $ would also accept a line break behind the text.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{1,2}:[0-5]\d:[0-5]\d\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
WHOLE_NUMBER = r"^[0-9]+\z"
INTEGER = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """Text ``yyyy-MM-dd H:mm:ss`` to ``timestamp_ntz``; anything else to null.

    Impossible values (hour 24, 30 February) give null too. The result does not
    depend on the session time zone.
    """
    t = _col(text)
    # once the pattern holds, every field sits at a known place: cut it out with plain substrings
    clock = F.substring(t, 12, 8)
    minute_second = F.substring_index(clock, ":", -2)
    ts = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring_index(clock, ":", 1).cast("int"),
        F.substring(minute_second, 1, 2).cast("int"),
        F.substring(minute_second, 4, 2).cast("int"),
    )
    return F.when(t.rlike(TIME_PATTERN), ts)


def time_text(time: Column | str) -> Column:
    """A zoneless time as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` and ``date_trunc`` would read it in the session's time
    zone, where an hour may be missing in spring.
    """
    return F.substring(_col(time).cast("string"), 1, 19)


def parse_date(text: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` to a date; anything else to null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def blank_to_null(text: Column | str) -> Column:
    """Empty or all-blank text becomes null; other text is kept exactly."""
    t = _col(text)
    return F.when(~t.rlike(r"^\s*$"), t)


def parse_id_list(text: Column | str) -> Column:
    """Comma list of ids to ``array<bigint>``.

    Tokens are trimmed; empty tokens and tokens that are not whole numbers are
    dropped; order and repeats are kept. Null text, or text without one valid
    token, gives null.
    """
    tokens = F.transform(F.split(_col(text), ","), lambda s: F.trim(s))
    valid = F.filter(tokens, lambda s: s.rlike(WHOLE_NUMBER))
    ids = F.filter(F.transform(valid, lambda s: s.try_cast("bigint")), lambda v: v.isNotNull())
    return F.when(F.size(ids) > 0, ids)


def parse_text_list(text: Column | str) -> Column:
    """Comma list of text values, empty tokens dropped, exact text kept."""
    return F.filter(F.split(_col(text), ","), lambda s: s != "")


def parse_int_list(text: Column | str) -> Column:
    """Comma list of integers; tokens are trimmed and non-integer tokens dropped."""
    tokens = F.transform(F.split(_col(text), ","), lambda s: F.trim(s))
    valid = F.filter(tokens, lambda s: s.rlike(INTEGER))
    return F.filter(F.transform(valid, lambda s: s.try_cast("bigint")), lambda v: v.isNotNull())
