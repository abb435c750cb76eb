"""Labelled rows for fitting a classifier: a bounded sample that does not depend on how the rows are stored."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> pa.Table:
    """About ``per_label`` rows of each value of ``label`` (all, if fewer), in the order of a hash of ``key``.

    Rows are chosen by hash while the table is read, so only the sample
    reaches the driver. Its size is at most ``per_label`` times the number of
    labels. Rows without a label or a key take no part.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return pa.table({c: [] for c in rows.columns})
    place = (F.xxhash64(F.col(key), F.lit(17)) / F.lit(2.0**64)) + 0.5
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_label / n))])
    table = rows.where(place <= share[F.col(label)]).withColumn("_place", place).toArrow()
    return table.sort_by([("_place", "ascending"), (key, "ascending")]).drop_columns(["_place"])
