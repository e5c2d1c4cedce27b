"""Releases survive compaction, and growth estimates follow landing months whatever the batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import lines_df, rows_of

from genoframe.operators import vcf
from genoframe.streaming import growth
from genoframe.streaming.releases import VersionedStore


def delivery(spark, name: str, sample: str, day: str, positions, gene: str = "G"):
    records = [f"1\t{p}\t.\tA\tT\t.\tPASS\tCALLERS_COUNT=2;ANN=T|x|LOW|{gene},T|y|LOW|{gene}" for p in positions]
    text = "\n".join([f'##SnpEffCmd="SnpEff db /data/N-{sample} out"', *records])
    return vcf.input_lines(lines_df(spark, {name: text}, f"{day} 00:00:00"))


def test_releases_stay_readable_through_compaction(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    assert store.summary().count() == store.read().count() == 0
    for name, day, positions in (("vcf/a.vcf", "2018-01-05", [1, 2]), ("vcf/b.vcf", "2018-02-01", [3]), ("vcf/c.vcf", "2018-03-01", [])):
        store.add(delivery(spark, name, "B" if name == "vcf/b.vcf" else "A", day, positions), F.lit(dt.date.fromisoformat(day)))
    want = [(dt.date(2018, 1, 5), "A", "vcf/a.vcf", 2, 2), (dt.date(2018, 2, 1), "A", "vcf/a.vcf", 2, 2), (dt.date(2018, 2, 1), "B", "vcf/b.vcf", 1, 1),
            (dt.date(2018, 3, 1), "A", "vcf/c.vcf", 0, 0), (dt.date(2018, 3, 1), "B", "vcf/b.vcf", 1, 1)]
    files, versions = store.data_files(), store.versions()
    assert rows_of(store.summary()) == want
    store.rewrite()
    # A log entry without its success mark, as a stopped writer leaves it.
    (tmp_path / "store" / "log" / "99").mkdir()
    assert rows_of(store.summary()) == want and store.versions() == versions
    reader = store.read("2018-02-01")
    store.compact()
    assert rows_of(store.summary()) == want and store.data_files() < files
    # A reader that began before the compaction still finds its files.
    assert sorted(r["pos"] for r in reader.collect()) == sorted(r["pos"] for r in store.read("2018-02-01").collect()) == [1, 2, 3]
    assert [r["pos"] for r in store.read().collect()] == [3]


def test_growth_counts_a_site_once(spark, tmp_path):
    first = delivery(spark, "vcf/a.vcf", "A", "2018-01-31", range(3000))
    later = delivery(spark, "vcf/b.vcf", "B", "2018-02-01", range(2000, 6000))
    other = delivery(spark, "vcf/c.vcf", "C", "2018-02-02", [7, 7], "H")
    batches = [later.filter("line_no % 2 = 0"), first, later.filter("line_no % 2 = 1").unionByName(other), first]
    for number, batch in enumerate(batches):
        growth.write_sketches(batch, number, str(tmp_path))
    growth.write_sketches(batches[0], 0, str(tmp_path))         # replayed after a restart
    found = {(r["gene"], r["month"].month): (r["sites_in_month"], r["sites_to_date"]) for r in growth.gene_site_growth(spark, str(tmp_path)).collect()}
    want = {("G", 1): (3000, 3000), ("G", 2): (4000, 6000), ("H", 2): (1, 1)}
    assert found.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(found[key], want[key]))
