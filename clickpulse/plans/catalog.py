"""The typed inputs of every job, loaded from a folder of raw tables.

``Tables(spark, folder)`` reads each raw table lazily with its explicit
schema and exposes the typed, de-duplicated forms the jobs expect. In
production the typed action log is stored once by ``action_log_ingest`` and
passed in with ``Tables(..., actions=spark.read.parquet(stored))``, so jobs
read it partition-pruned by date instead of typing the raw log again. Where many
jobs follow, ``session_actions`` (its actions of sessions, stored by session) and
``activity`` (the typed visits and purchases) save each of them a shuffle too.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ads import ad_clicks
from clickpulse.operators.ingest import (
    actions_between,
    normalize_actions,
    normalize_activity,
    normalize_session_actions,
    raw_day_filter,
    registrations,
    type_actions,
)
from clickpulse.operators.users import PURCHASE
from clickpulse.sources.tables import read_raw


class Tables:
    def __init__(self, spark: SparkSession, folder: str, actions: DataFrame | None = None, fmt: str = "parquet",
                 session_actions: DataFrame | None = None, activity: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._actions = actions
        self._session_actions = session_actions
        self._activity = activity

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    @cached_property
    def actions(self) -> DataFrame:
        """Typed actions, one row per ``action_seq``."""
        return self._actions if self._actions is not None else normalize_actions(self.raw("user_visit_action"))

    @property
    def delivered_actions(self) -> DataFrame:
        """Typed actions in which copies may remain, for jobs that gather rows anyway and drop copies there."""
        return self._actions if self._actions is not None else type_actions(self.raw("user_visit_action"))

    def actions_with(self, *columns: str) -> DataFrame:
        """Typed actions with at least one of ``columns``.

        On the raw log the condition runs before de-duplication (copies are
        identical), so it reaches the Parquet scan and other rows are never shuffled.
        """
        some = reduce(or_, (F.col(c).isNotNull() for c in columns))
        if self._actions is not None:
            return self._actions.where(some)
        return normalize_actions(self.raw("user_visit_action").where(some))

    @property
    def actions_are_stored(self) -> bool:
        """True when actions come from a stored typed log (cheap to read again), not from the raw log."""
        return self._actions is not None

    def actions_in(self, start=None, end=None) -> DataFrame:
        """Typed actions filed on days ``start`` to ``end`` (inclusive; a missing bound is open).

        On the raw log the day filter runs before de-duplication (copies share
        their day), and its text form reaches the Parquet scan, so only the
        wanted days are read and shuffled. On a stored typed log it prunes
        date partitions.
        """
        if self._actions is not None:
            return actions_between(self._actions, start, end)
        return normalize_actions(self._raw_days(start, end))

    def session_actions_in(self, start=None, end=None) -> DataFrame:
        """``actions_in`` without the actions that belong to no session; on the raw log, each session's are in one partition."""
        if self._session_actions is not None:
            return actions_between(self._session_actions, start, end)
        if self._actions is not None:
            return actions_between(self._actions, start, end).where(F.col("session_id").isNotNull())
        return normalize_session_actions(self._raw_days(start, end))

    def _raw_days(self, start, end) -> DataFrame:
        raw = self.raw("user_visit_action")
        return raw if start is None and end is None else raw.where(raw_day_filter(start, end))

    @cached_property
    def activity(self) -> DataFrame:
        """Typed visits and purchases, one row per ``log_id``."""
        return self._activity if self._activity is not None else normalize_activity(self.raw("user_action_log"))

    @cached_property
    def purchases(self) -> DataFrame:
        """Typed purchases, one row per ``log_id``; visits are left out before copies are removed."""
        return normalize_activity(self.raw("user_action_log").where(F.col("action_type") == PURCHASE))

    @cached_property
    def ad_clicks(self) -> DataFrame:
        """Typed advertising clicks of known users, one row per ``click_id``."""
        return ad_clicks(self.raw("ad_click_log").where(F.col("user_id").isNotNull() & F.col("ad_id").isNotNull()))

    def activity_in(self, first_day, last_day) -> DataFrame:
        """Typed activity that may fall on days ``first_day`` to ``last_day``.

        A text range on the raw time (a superset: every well-formed time of
        those days starts with a date in the range) runs before
        de-duplication and reaches the Parquet scan; the jobs then apply their
        exact periods to the parsed times.
        """
        after_last = (dt.date.fromisoformat(str(last_day)) + dt.timedelta(days=1)).isoformat()
        if self._activity is not None:
            first, end = (F.lit(str(day)).cast("timestamp_ntz") for day in (first_day, after_last))
            return self._activity.where((F.col("action_time") >= first) & (F.col("action_time") < end))
        raw = self.raw("user_action_log")
        raw = raw.where((F.col("action_time") >= F.lit(str(first_day))) & (F.col("action_time") < F.lit(after_last)))
        return normalize_activity(raw)

    @cached_property
    def registrations(self) -> DataFrame:
        """One registration per user."""
        return registrations(self.raw("user_base_info"))

    @property
    def users(self) -> DataFrame:
        return self.raw("user_info")

    @property
    def products(self) -> DataFrame:
        return self.raw("product_info")

    @property
    def cities(self) -> DataFrame:
        return self.raw("city_info")

    @property
    def tasks(self) -> DataFrame:
        return self.raw("task_info")
