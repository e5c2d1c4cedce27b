"""Reading text files into line tables and round trips of stored outputs."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path
from genoframe.sources.lines import scan_text_files


def test_scan_text_files_numbers_lines_across_splits(spark):
    folder = Path(tempfile.mkdtemp(prefix="genoframe-scan-"))
    # Made-up text files; the big one is cut into many splits below.
    (folder / "big.vcf").write_text("".join(f"line {i:05d}\n" for i in range(1, 3001)))
    (folder / "small.vcf").write_text("a\nb\nc\n")
    (folder / "skip.txt").write_text("x\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_text_files(spark, str(folder), "*.vcf").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_no"], r["value"]) for r in rows if r["source_file"].endswith("big.vcf"))
    assert big == [(i, f"line {i:05d}") for i in range(1, 3001)]
    small = sorted((r["line_no"], r["value"]) for r in rows if r["source_file"].endswith("small.vcf"))
    assert small == [(1, "a"), (2, "b"), (3, "c")]
    assert not any(r["source_file"].endswith(".txt") for r in rows)
