"""Tab-separated field extracts: one file per tumor sample, a header row naming the fields.

Files may use either extract layout (68 or 69 fields), so the header of each
file is parsed into a name list and every later line pairs its values with the
names by position.  Header names lose their '.' (``ANN[*].GENE`` ->
``ANN[*]GENE``), as in stored gene records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_literal, strip_cr
from .joins import broadcast_if_small


def file_sample(source_file="source_file", pieces: int = 4) -> Column:
    """Sample id of an extract file: the first ``pieces`` '_' parts of its base name."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    base = F.element_at(split_literal(sf, "/"), -1)
    return F.array_join(F.slice(split_literal(base, "_"), 1, pieces), "_")


def extract_headers(lines: DataFrame) -> DataFrame:
    """Per file: line number of the header and its field names without '.'."""
    return (lines.groupBy("source_file")
            .agg(F.min("line_no").alias("header_line"),
                 F.min_by(strip_cr("value"), "line_no").alias("header"))
            .select("source_file", "header_line",
                    split_literal(F.translate("header", ".", ""), "\t").alias("names")))


def extract_rows(lines: DataFrame) -> DataFrame:
    """Data rows: ``source_file, line_no, names, values`` (empty lines skipped)."""
    headers = broadcast_if_small(extract_headers(lines))
    body = lines.join(headers, "source_file").filter(F.col("line_no") > F.col("header_line"))
    v = strip_cr("value")
    return (body.filter(v != "")
            .select("source_file", "line_no", "names", split_literal(v, "\t").alias("values")))


def value_of(name: str) -> Column:
    """The row's value of field ``name`` (a header name without '.'), NULL when missing."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("values"), pos - 1))


def row_entries() -> Column:
    """All of a row's fields as ``array<struct<name, value>>`` in header order."""
    return F.transform(F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value")),
                       lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value")))
