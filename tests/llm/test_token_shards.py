"""Token shards: exact round trip and keyed access."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from genoframe.llm.token_shards import PerfectHash, TokenShard, read_shards, write_shards


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5000))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:0])) == 0


def test_round_trip(spark, tmp_path):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    texts = [None, "", " ", "a  b\n\n c", "it's <|endoftext|>", "é中文 🙂  x", "long " * 30000]
    rows = [(i * 7 % 101, texts[i % len(texts)], "x") for i in range(101)] + [(3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    manifest = write_shards(docs, f"file://{tmp_path}/shards", path.read_text(encoding="utf-8"))
    got = {}
    at = 0
    for r in sorted(read_shards(manifest).collect(), key=lambda r: r["start"]):
        assert r["start"] == at and r["n_tokens"] == len(r["ids"]) // 4
        at += r["n_tokens"]
        got.setdefault(r["doc_id"], []).append(zlib.crc32(r["ids"]))
    assert list(got) == [None, *range(101)]
    want = {}
    for key, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.setdefault(key, []).append(zlib.crc32(ids.tobytes()))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    shard = TokenShard(manifest.orderBy("first").first()["file"])
    assert shard.tokens(10 ** 12) is None and shard.tokens(int(shard.keys[1])) is not None


def test_empty_table(spark, tmp_path):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_shards(write_shards(docs, f"file://{tmp_path}/none", path.read_text(encoding="utf-8"))).collect() == []
