"""Labels, grades and salts computed from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area name -> area grade; every other area, null included, is graded "D Level".
AREA_LEVELS = {
    "China North": "A Level",
    "China East": "A Level",
    "China South": "B Level",
    "China Middle": "B Level",
    "West North": "C Level",
    "West South": "C Level",
}
OTHER_AREA_LEVEL = "D Level"

SELF = "Self"
THIRD_PARTY = "Third Party"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_level(area: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Grade an area by exact name; names outside the mapping get ``D Level``."""
    mapping = AREA_LEVELS if mapping is None else mapping
    a = _col(area)
    expr = None
    for name, level in mapping.items():
        expr = F.when(a == name, level) if expr is None else expr.when(a == name, level)
    if expr is None:
        return F.lit(OTHER_AREA_LEVEL)
    return expr.otherwise(OTHER_AREA_LEVEL)


def product_status(extend_info: Column | str) -> Column:
    """``Self`` when the JSON details hold ``product_status`` 0 (number or text), else ``Third Party``.

    Null, empty or broken JSON and a missing key all give ``Third Party``.
    """
    text = _col(extend_info)
    status = F.get_json_object(text, "$.product_status")
    # an object only: the parser would accept text after the first value
    valid = F.try_parse_json(text).isNotNull() & text.rlike(r"(?s)^\s*\{.*\}\s*$")
    return F.when(valid & (status == "0"), SELF).otherwise(THIRD_PARTY)


def concat_long_string(value: Column | str, text: Column | str, sep: str = ":") -> Column:
    """Label ``<value><sep><text>``, for example ``3:Paris``; null when either part is null."""
    return F.concat(_col(value).cast("string"), F.lit(sep), _col(text))


def salt_of(row_key: Column | str, salts: int) -> Column:
    """A salt in ``[0, salts)`` that depends only on the row key, so retries agree."""
    return F.pmod(F.xxhash64(_col(row_key)), F.lit(salts)).cast("int")


def random_prefix(key: Column | str, salt: Column) -> Column:
    """Prefix a key with its salt and an underscore: ``3_key``."""
    return F.concat(salt.cast("string"), F.lit("_"), _col(key).cast("string"))


def remove_random_prefix(salted: Column | str) -> Column:
    """Strip the salt prefix only, so keys that contain ``_`` stay whole."""
    s = _col(salted)
    return F.substr(s, F.instr(s, "_") + 1)
