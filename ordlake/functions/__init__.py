"""Column functions: money arithmetic and rounding, order-date parsing, UTC days and hours."""

from ordlake.functions.dates import is_readable_date, iso_date_param, readable_date, utc_date, utc_hour_start
from ordlake.functions.money import (
    exact_line_value,
    exact_sum,
    line_value,
    money_text,
    round_money,
    to_double,
)

__all__ = [
    "exact_line_value",
    "exact_sum",
    "is_readable_date",
    "iso_date_param",
    "line_value",
    "money_text",
    "readable_date",
    "round_money",
    "to_double",
    "utc_date",
    "utc_hour_start",
]
