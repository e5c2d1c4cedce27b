"""Stores keep earlier merges, hold each sample's latest delivery, and report only their own run."""

from __future__ import annotations

from helpers import lines_df

from genoframe.operators import vcf
from genoframe.plans import stores
from genoframe.sources.lines import scan_text_files
from genoframe.streaming import ingest


def vcf_text(sample: str, position: int) -> str:
    return "\n".join([
        f'##SnpEffCmd="SnpEff db /data/{sample}_N1-{sample}_T1 out"',
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tNORMAL\tTUMOR",
        f"1\t{position}\t.\tA\tT\t.\tPASS\tCALLERS_COUNT=2;COSMIC_NC;ANN=T|missense_variant|HIGH|G1|E1\tGT:AD\t0/0:5,0\t0/1:5,5"])


def test_merges_add_up(spark, tmp_path):
    store = str(tmp_path / "store")
    stores.merge_deliveries(lines_df(spark, {"vcf/a.vcf": vcf_text("A_1_1_B", 10)}), store).count()
    both = stores.merge_deliveries(lines_df(spark, {"vcf/b.vcf": vcf_text("B_1_1_B", 20)}), store)
    assert sorted(r["pos"] for r in both.collect()) == [10, 20]


def landed(spark, name: str, text: str, day: int):
    return lines_df(spark, {name: text}, f"2018-06-{day:02d} 00:00:00")


def test_a_redelivery_replaces_the_stored_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    stores.merge_deliveries(landed(spark, "vcf/a.vcf", vcf_text("A_1_1_B", 10), 1), store)
    stores.merge_deliveries(landed(spark, "vcf/b.vcf", vcf_text("B_1_1_B", 20), 1), store)
    late = stores.merge_deliveries(landed(spark, "vcf/a.rerun.vcf", vcf_text("A_1_1_B", 11), 3), store)
    assert sorted(r["pos"] for r in late.collect()) == [11, 20]
    stored = spark.read.parquet(f"{store}/current").filter("line_no is not null")
    assert sorted(r["pos"] for r in stored.collect()) == [11, 20]
    older = stores.merge_deliveries(landed(spark, "vcf/a.old.vcf", vcf_text("A_1_1_B", 12), 2), store)
    assert sorted(r["pos"] for r in older.collect()) == [11, 20]


def test_a_header_that_lands_last_names_the_sample(spark, tmp_path):
    store = str(tmp_path / "store")
    first = landed(spark, "vcf/a.vcf", vcf_text("A_1_1_B", 10), 1)
    again = landed(spark, "vcf/a.rerun.vcf", vcf_text("A_1_1_B", 11), 2)
    stores.merge_deliveries(first, store)
    # Without its header the newer file counts as a sample of its own.
    without = stores.merge_deliveries(again.filter("line_no > 2"), store)
    assert sorted((r["sample_key"], r["pos"]) for r in without.collect()) == [("A_1_1_B", 10), ("vcf/a.rerun.vcf", 11)]
    named = stores.merge_deliveries(again.filter("line_no <= 2"), store)
    assert [(r["sample_key"], r["pos"]) for r in named.collect()] == [("A_1_1_B", 11)]
    counts = ingest.sample_record_counts(spark, store).collect()
    assert [tuple(r) for r in counts] == [("A_1_1_B", 2, 2)]


def test_streams_with_new_checkpoints_add_to_the_store(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for i, name in enumerate(("A_1_1_B", "B_1_1_B")):
        lines = landed(spark, f"vcf/{name}.vcf", vcf_text(name, i), 1)
        lines.write.parquet(f"{landing}-{i}")
        stream = spark.readStream.schema(lines.schema).parquet(f"{landing}-{i}")
        ingest.run_stream(stream, store, str(tmp_path / f"checkpoint-{i}")).awaitTermination()
    assert sorted(r["pos"] for r in ingest.current_records(spark, store).collect()) == [0, 1]
    assert sorted((r["gene"], r["effect"]) for r in ingest.effect_rows(spark, store).collect()) \
        == [("G1", "missense_variant")] * 2


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    (tmp_path / "text").mkdir()
    want = [f"line {i}" for i in range(1, 3001)]
    (tmp_path / "text" / "a.txt").write_text("\n".join(want))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for built, read in (("4096b", "1000b"), ("1000b", "128m")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", built)
            lines = scan_text_files(spark, str(tmp_path / "text"))
            spark.conf.set("spark.sql.files.maxPartitionBytes", read)
            assert [r["value"] for r in lines.orderBy("line_no").collect()] == want
            assert lines.agg({"line_no": "max"}).first()[0] == len(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
