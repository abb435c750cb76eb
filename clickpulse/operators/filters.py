"""Row predicates and the session segment filter.

Each predicate passes every row when its parameter is absent, so a task that
names no age range, say, does not filter on age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def between_filter(column: str, lo, hi) -> Column:
    """Inclusive range, applied only when both bounds are given; a null value fails."""
    if lo is None or hi is None:
        return F.lit(True)
    return F.coalesce(F.col(column).between(F.lit(lo), F.lit(hi)), F.lit(False))


def any_of_filter(column: str, values: Sequence | None, is_list: bool = False) -> Column:
    """The value, or any element of a list value, is one of ``values``.

    No values passes every row; a null value or an empty list fails.
    """
    if not values:
        return F.lit(True)
    if is_list:
        wanted = F.array(*[F.lit(v).cast("long") if isinstance(v, int) else F.lit(v) for v in values])
        return F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False))
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def equal_filter(column: str, value) -> Column:
    """Case-sensitive equality; no value passes every row, a null value fails."""
    if value is None:
        return F.lit(True)
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    return df.where(between_filter(column, lo, hi))


def filter_any_of(df: DataFrame, column: str, values: Sequence | None, is_list: bool = False) -> DataFrame:
    return df.where(any_of_filter(column, values, is_list))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(equal_filter(column, value))


def filter_sessions(
    sessions: DataFrame,
    start_age: int | None = None,
    end_age: int | None = None,
    professionals: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    sex: str | None = None,
    keywords: Sequence[str] | None = None,
    category_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Sessions (with user attributes) meeting every given segment criterion.

    Age applies only when both bounds are given. Text comparisons are exact.
    One ``where``, which Catalyst pushes as far down as the plan allows.
    """
    cond = (
        between_filter("age", start_age, end_age)
        & any_of_filter("professional", professionals)
        & any_of_filter("city", cities)
        & equal_filter("sex", sex)
        & any_of_filter("search_keywords", keywords, is_list=True)
        & any_of_filter("click_category_ids", [int(c) for c in category_ids] if category_ids else None, is_list=True)
    )
    return sessions.where(cond)
