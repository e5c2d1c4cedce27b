"""Key/value lists such as VCF INFO (``k=v;flag;...``) and FORMAT/sample pairs.

Spark's ``str_to_map`` and ``map_from_entries`` raise on a repeated key under
the default dedup policy, and input files do repeat keys.  ``last_wins_map``
builds the map itself, keeping each key's last value, so no session setting is
needed.  A row's map is built once in its own projection; every later lookup is
a cheap ``map[key]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def last_wins_map(keys, values) -> Column:
    """``map<string,string>`` of two parallel arrays; a repeated key keeps its last value.

    ``keys`` and ``values`` should be plain columns (stage them in a projection
    of their own).  Rows without repeated keys take the linear
    ``map_from_arrays`` path; only rows with a repeat pay for the quadratic
    last-occurrence search.
    """
    keys, values = col_(keys), col_(values)
    rk = F.reverse(keys)
    rv = F.reverse(values)
    uniq = F.array_distinct(rk)
    # In the reversed arrays the first position of a key is its last occurrence.
    picked = F.transform(uniq, lambda k: F.element_at(rv, F.array_position(rk, k).cast("int")))
    slow = F.map_from_arrays(uniq, picked)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys),
                  F.map_from_arrays(keys, values)).otherwise(slow)


def kv_keys(text, sep: str = ";", kv_sep: str = "=") -> Column:
    """Keys of a separated ``k=v`` list (an entry without ``kv_sep`` is a flag)."""
    entries = F.split(col_(text), re.escape(sep))
    return F.transform(entries, lambda e: F.substring_index(e, kv_sep, 1))


def kv_values(text, sep: str = ";", kv_sep: str = "=") -> Column:
    """Values of a separated ``k=v`` list; NULL for flags.  Only the first ``kv_sep`` splits."""
    entries = F.split(col_(text), re.escape(sep))
    return F.transform(entries, lambda e: F.get(F.split(e, re.escape(kv_sep), 2), 1))


def padded_values(keys, values) -> Column:
    """``values`` cut or padded with NULL to the length of ``keys``."""
    vals = F.coalesce(col_(values), F.array().cast("array<string>"))
    return F.transform(col_(keys), lambda k, i: F.get(vals, i))


def lookup(m, key: str) -> Column:
    """Value of ``key`` in map ``m`` (NULL when absent or a flag)."""
    return F.try_element_at(col_(m), F.lit(key))


def has_key(m, key: str) -> Column:
    """True when ``key`` is present in map ``m``; false for a NULL map."""
    return F.coalesce(F.map_contains_key(col_(m), F.lit(key)), F.lit(False))
