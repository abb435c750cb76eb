"""JSON lines loaded into a typed table, with every line that doesn't fit kept in a quarantine table.

Spark's JSON reader turns what it can't read into nulls, and a bad line then looks
like a row without values. Here each line is judged first. A line is either
loaded whole or kept whole, together with its file and the reason, so the two
tables always add up to the lines, and a bad delivery can be mended and loaded
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NOT_JSON, BAD_FIELD = "not_json", "bad_field"

# How a JSON value's own type is called, for each type of column that it fits.
FITTING = {"bigint": "BIGINT", "string": "STRING", "boolean": "BOOLEAN", "double": r"BIGINT|DOUBLE|DECIMAL\(.*\)"}


def judged_lines(spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Every line under ``path`` with ``reason``, ``value`` (a struct of ``schema``), ``line`` and ``source_file``.

    ``reason`` is ``not_json`` for a line that isn't one complete JSON object,
    and ``bad_field`` if a key of ``required`` is missing or null, or a value
    doesn't fit its column's type (whole numbers fit ``double``); otherwise it is
    null. Keys outside ``schema`` are ignored, missing ones give null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    # The parser stops behind the first value. As the first of two in an array, the line must be one value and no more.
    # Exploding one element keeps Spark from parsing the line again in every expression and filter that uses it.
    lines = lines.select("line", "source_file", F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), "line", F.lit(",0]"))))).alias("both"))
    both = F.col("both")
    alone = F.try_variant_get(both, "$[1]", "string").eqNullSafe(F.lit("0")) & F.try_variant_get(both, "$[2]", "variant").isNull()
    parsed = lines.withColumn("json", F.when(alone, F.try_variant_get(both, "$[0]", "variant")))

    def kind(key: str) -> Column:
        own = F.schema_of_variant(F.try_variant_get("json", f"$['{key}']", "variant"))
        return F.coalesce(own, F.lit("VOID"))

    bad = F.lit(False)
    for field in schema:
        fits = FITTING[field.dataType.simpleString()] + ("" if field.name in required else "|VOID")
        bad = bad | ~kind(field.name).rlike(f"^({fits})$")
    whole = F.coalesce(F.schema_of_variant("json").startswith("OBJECT"), F.lit(False))
    reason = F.when(~whole, NOT_JSON).when(bad, BAD_FIELD)
    value = F.struct(*[F.try_variant_get("json", f"$['{f.name}']", f.dataType.simpleString()).alias(f.name) for f in schema])
    judged = parsed.select(F.explode(F.array(F.struct(reason.alias("reason"), value.alias("value")))).alias("judged"), "line", "source_file")
    return judged.select("judged.reason", "judged.value", "line", "source_file")


def load_json_lines(
    spark: SparkSession, path: str, schema: StructType, table: str, quarantine: str, required: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Load the lines under ``path`` into Parquet tables at ``table`` and ``quarantine``, and return both.

    ``table`` has the columns of ``schema`` and ``source_file``; ``quarantine``
    has ``reason``, ``bad_line`` and ``source_file``. A rerun replaces both.
    """
    lines = judged_lines(spark, path, schema, required)
    lines.where("reason is null").select("value.*", "source_file").write.mode("overwrite").parquet(table)
    bad = lines.where("reason is not null").select("reason", F.col("line").alias("bad_line"), "source_file")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(table), spark.read.parquet(quarantine)
