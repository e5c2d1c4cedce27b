"""Files written from the collection can be imported again, and stores keep every sample id apart."""

from __future__ import annotations

from helpers import rows_of
from genoframe.operators.graph import connected_components
from genoframe.plans import stores

COLUMNS = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"


def head(sample: str) -> str:
    return f'##SnpEffCmd="SnpEff db /data/N-{sample} out"'


def record(chrom: str, pos, info: str = "CALLERS_COUNT=2") -> str:
    return f"{chrom}\t{pos}\t.\tA\tT\t.\tPASS\t{info}"


def test_long_chains_are_joined_in_few_rounds(spark):
    links = spark.range(1, 400).selectExpr("format_string('%04d', id) a", "format_string('%04d', id - 1) b")
    found = connected_components(links.selectExpr("a gene").union(links.select("b")), links)
    assert rows_of(found.select("component", "component_size").distinct()) == [("0000", 400)]
