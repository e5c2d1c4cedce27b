"""Column-expression helpers shared by the operators."""

from .kv import has_key, kv_keys, kv_values, last_wins_map, lookup, padded_values
from .text import (digits_int, digits_long, field, null_if_dot, null_if_empty,
                   split_literal, strip_cr, to_double, to_int)
from .time import utc_date

__all__ = [
    "digits_int", "digits_long", "field", "has_key", "kv_keys", "kv_values", "last_wins_map",
    "lookup", "padded_values",
    "null_if_dot", "null_if_empty", "split_literal", "strip_cr", "to_double", "to_int",
    "utc_date",
]
