"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

from pyspark.sql import functions as F


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def lines_df(spark, files: dict[str, str], landed_at: str = "2018-06-01 00:00:00"):
    """A line table built from in-memory file texts (``name -> text``)."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    return df.withColumn("landed_at", F.to_timestamp(F.lit(landed_at))).select(
        "source_file", "line_no", "landed_at", "value")


def write_table(df, folder: Path, name: str) -> None:
    df.write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
