"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from clickpulse.functions.parsing import (
    blank_to_null,
    parse_date,
    parse_id_list,
    parse_int_list,
    parse_text_list,
    parse_time,
)
from clickpulse.functions.numbers import half_up_ratio, money, round_money
from clickpulse.functions.labels import (
    AREA_LEVELS,
    area_level,
    concat_long_string,
    product_status,
    random_prefix,
    remove_random_prefix,
    salt_of,
)

__all__ = [
    "blank_to_null",
    "parse_date",
    "parse_id_list",
    "parse_int_list",
    "parse_text_list",
    "parse_time",
    "half_up_ratio",
    "money",
    "round_money",
    "AREA_LEVELS",
    "area_level",
    "concat_long_string",
    "product_status",
    "random_prefix",
    "remove_random_prefix",
    "salt_of",
]
