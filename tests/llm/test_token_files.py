"""Packed token files: exact round trips of ids and texts, random access, and repeated writes."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from threadline.llm import token_files
from threadline.llm.byte_tokens import ByteTokenizer
from threadline.llm.token_files import TokenFile, pack_ids, read_tokens, storage, unpack_ids, write_tokens
from threadline.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 50256
SCHEMA = "doc_id long, text string, ids string, start string"


@pytest.fixture(scope="module")
def tokenizer():
    with open(TOKENIZER, encoding="utf-8") as file:
        return ByteTokenizer(file.read())


def _texts():
    """Random mixes of the pieces that make splitting hard, and null, empty and very long texts."""
    pick = random.Random(3)
    pieces = ["word", "Word", "é", "12", "'s", "'", ".", "?!", " ", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\u0085",
              "\x1c", "ß", "漢字", "<|endoftext|>", "don't", "🙂", "<|", "_"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 14))) for _ in range(3000)]
    return [*texts, None, "", "long text " * 50_000, "x" * 100_000, " " * 5000]


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, np.uint64).astype("<u4")
    packed = pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (unpack_ids(packed, 1001, width) == ids).all()


def test_parts_give_the_ids_of_whole_texts(tokenizer):
    texts = _texts()
    ids, places = tokenizer.encode(pa.array(texts).slice(5))
    for row, text in enumerate(texts[5:]):
        assert ids[places[row]:places[row + 1]].tolist() == tokenizer._ids(text or ""), text


def test_documents_read_back_in_order(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1 << 12)
    rows = [(number * 3 - 50, text) for number, text in enumerate(_texts())] + [(None, "no id"), (4, "twice"), (4, "twice")]
    random.Random(1).shuffle(rows)
    path = scratch_path(spark, "token-test")
    docs = spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA).repartition(7)
    write_tokens(docs, path, TOKENIZER, END)
    found = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    at = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "")), strict=True):
        ids = [*tokenizer._ids(text or ""), END]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)
    # Any range of a file's ids is read without the rest.
    system, folder = storage(path)
    name = max((file for file in system.get_file_info(token_files.fs.FileSelector(folder)) if file.path.endswith(".tok")),
               key=lambda file: file.size).path
    file = TokenFile(name)
    whole = file.ids(0, int(file.doc_ends[-1]))
    for first, end in [(0, 1), (4095, 4097), (5000, 30_000), (len(whole) - 1, len(whole)), (9, 9)]:
        assert (file.ids(first, end) == whole[first:end]).all()
    with pytest.raises(Exception, match="already holds token files"):
        write_tokens(docs, path, TOKENIZER, END)


def test_no_documents_give_no_rows(spark):
    path = scratch_path(spark, "token-test")
    write_tokens(spark.createDataFrame([], SCHEMA), path, TOKENIZER, END)
    assert read_tokens(spark, path).count() == 0
