"""Ids equal those of the tiktoken library, whatever text stands in the next row, and decode to the same bytes."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from genoframe.llm import byte_bpe

PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "word", "Word", "é", "漢字", "👍🏽", "'s", "'LL", "123", "45678", "!?", "...", " ", " ", "_", "aaaa", "\x00"]


def library(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


@pytest.fixture(scope="module")
def joined_spaces(tmp_path_factory) -> str:
    """A made-up vocabulary that joins spaces with each other and with line feeds."""
    tokens = [bytes([b]) for b in range(256)] + [b"  ", b" \n", b"    ", b"\n\n", b" w", b"or", b" wor", b"aa"]
    path = tmp_path_factory.mktemp("ranks") / "spaces.tiktoken"
    path.write_text("".join(f"{base64.b64encode(token).decode()} {rank}\n" for rank, token in enumerate(tokens)))
    return str(path)


def test_equals_the_library(spark, joined_spaces):
    draw = random.Random(8)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(12))) for _ in range(3000)]
    texts += [None, "", "a  ", "b", " ", "same", "same", "long " * 40_000, "x" * 3000, "  " * 3000]
    # One partition, so that each text stands right before the next one.
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", None)],
                                 "doc_id long, text string, ids string").coalesce(1)
    for path in (joined_spaces, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"):
        coder = library(path)
        rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
            assert row["ids"] == coder.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
        assert byte_bpe.encode(docs.limit(0), path).count() == 0


def test_ids_are_decoded_in_slices_of_bounded_size():
    text, edges = np.frombuffer(b"abccc", np.uint8), np.array([0, 1, 2, 5])
    lists = pa.array([[2], [0, 1], None, [], [2, 2, 2], [1]], pa.list_(pa.int32())).slice(1)
    parts = list(byte_bpe.list_slices(lists, most=2))
    assert [len(part.flatten()) for part in parts] == [2, 3, 1]
    assert [found for part in parts for found in byte_bpe.decoded_texts(part, text, edges).to_pylist()] \
        == [b"ab", None, b"", b"ccccccccc", b"b"]
    with pytest.raises(ValueError):
        byte_bpe.decoded_texts(pa.array([[3]], pa.list_(pa.int32())), text, edges)
