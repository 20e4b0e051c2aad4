"""Column-level helpers: strict parsing, exact KPI arithmetic, orderings, geography."""

from ledgerline.functions.exact import (exact_mean, exact_mean_int, exact_percent,
                                        exact_ratio, exact_sum)
from ledgerline.functions.ordering import first_by, first_per_key, latest_per_key
from ledgerline.functions.parsing import (is_decimal_text, is_integer_text, is_timestamp_text,
                                          parse_decimal, parse_integer, parse_timestamp)

__all__ = [
    "exact_mean", "exact_mean_int", "exact_percent", "exact_ratio", "exact_sum",
    "first_by", "first_per_key", "latest_per_key",
    "is_decimal_text", "is_integer_text", "is_timestamp_text",
    "parse_decimal", "parse_integer", "parse_timestamp",
]
