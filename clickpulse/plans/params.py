"""Task parameters.

A task row carries its parameters as a JSON object whose values are arrays;
only the first element of each array is used, and lists are comma-joined
text inside that element. ``task_params`` decodes every task in one pass;
``TaskParams`` is one decoded task on the driver, where plans are built.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.parsing import parse_date, parse_int_list, parse_text_list

TASK_TYPES = ("session", "page", "product", "activity")

PARAM_COLUMNS = [
    "start_date", "end_date", "start_age", "end_age", "professionals", "cities", "sex", "keywords",
    "category_ids", "target_page_flow", "previous_start_date", "previous_end_date",
    "regist_start_date", "regist_end_date",
]


class TaskError(ValueError):
    """A task that cannot run: unknown id, bad JSON, unknown type or missing parameters."""


def _first(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}[0]", "string")


def task_params(tasks: DataFrame) -> DataFrame:
    """One typed row per task; every parameter is null and ``param_ok`` false for invalid JSON."""
    v = F.try_parse_json("task_param")
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return tasks.select(
        "task_id",
        "task_type",
        ok.alias("param_ok"),
        when_ok(parse_date(_first(v, "startDate"))).alias("start_date"),
        when_ok(parse_date(_first(v, "endDate"))).alias("end_date"),
        when_ok(_first(v, "startAge").try_cast("int")).alias("start_age"),
        when_ok(_first(v, "endAge").try_cast("int")).alias("end_age"),
        when_ok(parse_text_list(_first(v, "professionals"))).alias("professionals"),
        when_ok(parse_text_list(_first(v, "cities"))).alias("cities"),
        when_ok(_first(v, "sex")).alias("sex"),
        when_ok(parse_text_list(_first(v, "keywords"))).alias("keywords"),
        when_ok(parse_int_list(_first(v, "categoryIds"))).alias("category_ids"),
        when_ok(parse_int_list(_first(v, "targetPageFlow"))).alias("target_page_flow"),
        when_ok(parse_date(_first(v, "previousStartDate"))).alias("previous_start_date"),
        when_ok(parse_date(_first(v, "previousEndDate"))).alias("previous_end_date"),
        when_ok(parse_date(_first(v, "registStartDate"))).alias("regist_start_date"),
        when_ok(parse_date(_first(v, "registEndDate"))).alias("regist_end_date"),
    )


@dataclasses.dataclass(frozen=True)
class TaskParams:
    """One task's decoded parameters."""

    task_id: int
    task_type: str | None
    param_ok: bool
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    target_page_flow: tuple[int, ...] | None = None
    previous_start_date: dt.date | None = None
    previous_end_date: dt.date | None = None
    regist_start_date: dt.date | None = None
    regist_end_date: dt.date | None = None

    def problem(self) -> str | None:
        """Why the task cannot run, or None when it can."""
        if not self.param_ok:
            return "task_param is not a valid JSON object"
        if self.task_type not in TASK_TYPES:
            return f"unknown task type {self.task_type!r}"
        if self.start_date is None or self.end_date is None:
            return "startDate and endDate are required"
        if self.task_type == "page" and not self.target_page_flow:
            return "a page task needs targetPageFlow"
        return None

    def require(self) -> "TaskParams":
        """The task itself, or a ``TaskError`` saying why it cannot run."""
        reason = self.problem()
        if reason:
            raise TaskError(f"task {self.task_id}: {reason}")
        return self


def _tuple(v):
    return tuple(v) if v is not None else None


def params_from_row(row) -> TaskParams:
    """A ``TaskParams`` from one row of ``task_params``."""
    r = row.asDict()
    for key in ("professionals", "cities", "keywords", "category_ids", "target_page_flow"):
        r[key] = _tuple(r[key])
    return TaskParams(**r)


def load_task(tasks: DataFrame, task_id: int) -> TaskParams:
    """Decode one task; an unknown id is a ``TaskError``. Only that one row reaches the driver."""
    rows = task_params(tasks.where(F.col("task_id") == F.lit(task_id).cast("long"))).limit(2).collect()
    if not rows:
        raise TaskError(f"unknown task id {task_id}")
    return params_from_row(rows[0])


DEFAULT_SAMPLE_BUDGET = 1000


def checked_budget(value) -> int:
    """A sample budget as an integer; anything but a positive whole number is a ``TaskError``."""
    text = str(value).strip()
    if not (text.isascii() and text.isdigit()) or int(text) == 0:
        raise TaskError(f"the sample budget must be a positive whole number, not {value!r}")
    return int(text)


def sample_budget(tasks: DataFrame, task_id: int) -> int:
    """How many sessions a task asks to sample (``extractSessionNumber``), 1000 if it does not say."""
    asked = _first(F.try_parse_json("task_param"), "extractSessionNumber")
    row = tasks.where(F.col("task_id") == F.lit(task_id).cast("long")).select(asked.alias("asked")).first()
    return DEFAULT_SAMPLE_BUDGET if row is None or row["asked"] is None else checked_budget(row["asked"])


def default_task_id(tasks: DataFrame, task_type: str) -> int:
    """The smallest task id of a type."""
    row = tasks.where(F.col("task_type") == task_type).agg(F.min("task_id").alias("t")).first()
    if row is None or row["t"] is None:
        raise TaskError(f"no task of type {task_type!r}")
    return int(row["t"])
