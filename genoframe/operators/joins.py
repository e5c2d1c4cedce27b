"""Join helpers: broadcast a side only when its size has been checked.

Dimension tables here (one row per input file or per split) grow with the
number of files, not with the lines, but a cohort can still hold very many
files.  ``broadcast_if_small`` materialises such a table once, with a reliable
checkpoint in the configured checkpoint folder (this also cuts its lineage),
measures it, and hints a broadcast only below a size in bytes.  Above it the join
stays a shuffle join, which adaptive execution may still convert at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Text size of the largest table that is copied to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialise ``df``; return it with a broadcast hint when its rows take at most ``max_bytes`` as text."""
    df = materialize(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
