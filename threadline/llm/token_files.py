"""Token ids in binary files: every id takes as few bits as the vocabulary needs.

A folder holds part files in document order and an index of them. A part file
is a row of blocks, then a table of contents. A block is up to ``BLOCK_IDS``
ids packed bit by bit, low bits first, and starts at a byte, so that any range
of ids is read by unpacking only the blocks it touches:

    blocks | document ids | ids known | document ends | block ends | block offsets | trailer

All numbers of the contents are 64-bit little-endian integers. Ends count ids
from the start of the file; offsets count bytes. The trailer holds the bits of
an id, the number of documents, the number of blocks and ``MAGIC``.

Spark writes and reads such folders as the format ``packed_tokens``. Tasks
write under names of their own, and only the files of tasks that succeeded
enter the index, so retried and lost tasks leave no trace in what is read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from threadline.llm.byte_tokens import byte_tokenizer

FORMAT = "packed_tokens"
MAGIC = int.from_bytes(b"tokbits1", "little")
INDEX = "_index.json"
BLOCK_IDS = 1 << 16
READ_IDS = 1 << 21
TRAILER_NUMBERS = 4
COLUMNS = "doc_id long, start long, ids binary"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of every id, one after another; the last byte is filled with zeros."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(packed: bytes, count: int, width: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    low = np.packbits(bits, axis=1, bitorder="little")
    ids = np.zeros((count, 4), np.uint8)
    ids[:, :low.shape[1]] = low
    return ids.view("<u4").ravel()


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it; plain paths and ``file:`` are local or mounted."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


class TokenFile:
    """Random access to the ids of one part file."""

    def __init__(self, path: str) -> None:
        system, place = storage(path)
        self._file = system.open_input_file(place)
        size = self._file.size()
        trailer = self._numbers(size - 8 * TRAILER_NUMBERS, TRAILER_NUMBERS)
        self.width, documents, blocks, magic = (int(number) for number in trailer)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of packed token ids")
        contents = self._numbers(size - 8 * (TRAILER_NUMBERS + 3 * documents + 2 * blocks), 3 * documents + 2 * blocks)
        self.doc_ids, self.known, self.doc_ends, self._block_ends, self._offsets = np.split(
            contents, np.cumsum([documents, documents, documents, blocks]))

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, offset), "<i8")

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids from position ``first`` up to ``end`` of the file."""
        if end <= first:
            return np.empty(0, "<u4")
        low, high = np.searchsorted(self._block_ends, [first, end - 1], "right")
        start = int(self._block_ends[low - 1]) if low else 0
        counts = np.diff(self._block_ends[low:high + 1], prepend=start)
        sizes = (counts * self.width + 7) // 8
        packed = self._file.read_at(int(sizes.sum()), int(self._offsets[low]))
        places = np.append(0, np.cumsum(sizes))
        found = [unpack_ids(packed[places[block]:places[block + 1]], int(count), self.width)
                 for block, count in enumerate(counts)]
        return np.concatenate(found)[first - start:end - start]


@dataclass
class WrittenPart(WriterCommitMessage):
    """One task's file and what it holds; ``name`` is empty if the task had no rows."""

    place: int
    name: str
    documents: int
    ids: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, width: int) -> None:
        self._path, self._width = path, width

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenPart:
        """Write rows (``doc_id``, ``ids`` as 32-bit little-endian integers) in the order given."""
        place = TaskContext.get().partitionId()
        name = f"part-{place:06d}-{uuid.uuid4().hex}.tok"
        system, folder = storage(self._path)
        docs, known, sizes, counts, offsets = [], [], [], [], []
        waiting, held, at, file = [], 0, 0, None
        for batch in iterator:
            if not len(batch):
                continue
            if file is None:
                system.create_dir(folder, recursive=True)
                file = system.open_output_stream(f"{folder}/{name}")
            docs.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            known.append(batch.column(0).is_valid().to_numpy(zero_copy_only=False))
            column = batch.column(1).cast(pa.large_binary())
            borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            sizes.append(np.diff(borders) // 4)
            waiting.append(np.frombuffer(column.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]].view("<u4"))
            held += len(waiting[-1])
            if held >= BLOCK_IDS:
                ids = np.concatenate(waiting)
                whole = held - held % BLOCK_IDS
                for first in range(0, whole, BLOCK_IDS):
                    at += self._block(file, ids[first:first + BLOCK_IDS], at, counts, offsets)
                waiting, held = [ids[whole:].copy()], held - whole
        if file is None:
            return WrittenPart(place, "", 0, 0)
        if held:
            self._block(file, np.concatenate(waiting), at, counts, offsets)
        ends = np.cumsum(np.concatenate(sizes))
        for numbers in (*docs, *known, ends, np.cumsum(counts), offsets, [self._width, len(ends), len(counts), MAGIC]):
            file.write(np.asarray(numbers, "<i8").tobytes())
        file.close()
        return WrittenPart(place, name, len(ends), int(ends[-1]))

    def _block(self, file: pa.NativeFile, ids: np.ndarray, at: int, counts: list, offsets: list) -> int:
        packed = pack_ids(ids, self._width)
        file.write(packed)
        counts.append(len(ids))
        offsets.append(at)
        return len(packed)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """List the files of all tasks in document order; what is not listed does not count."""
        system, folder = storage(self._path)
        system.create_dir(folder, recursive=True)
        parts = sorted((part for part in messages if part and part.name), key=lambda part: part.place)
        with system.open_output_stream(f"{folder}/{INDEX}") as file:
            file.write(json.dumps([[part.name, part.documents, part.ids] for part in parts]).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Remove the files that this write made."""
        system, folder = storage(self._path)
        for part in messages:
            if part and part.name:
                system.delete_file(f"{folder}/{part.name}")


@dataclass
class _Part(InputPartition):
    name: str
    start: int


class _Reader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self._path = path

    def partitions(self) -> list[_Part]:
        """One task for each part file, with the number of ids in the files before it."""
        system, folder = storage(self._path)
        with system.open_input_stream(f"{folder}/{INDEX}") as file:
            parts = json.loads(file.read())
        starts = np.cumsum([0, *(ids for _, _, ids in parts)])
        return [_Part(name, int(start)) for (name, _, _), start in zip(parts, starts, strict=False)]

    def read(self, partition: _Part | None) -> Iterator[pa.RecordBatch]:
        """Documents with their ids, about ``READ_IDS`` ids at a time."""
        if partition is None:  # an empty table has no parts
            return
        part = TokenFile(f"{self._path}/{partition.name}")
        starts = np.append(0, part.doc_ends)
        row, rows = 0, len(part.doc_ends)
        while row < rows:
            end = min(rows, max(row + 1, int(np.searchsorted(part.doc_ends, starts[row] + READ_IDS, "right"))))
            ids = part.ids(int(starts[row]), int(starts[end]))
            borders = (starts[row:end + 1] - starts[row]) * 4
            column = pa.Array.from_buffers(pa.binary(), end - row, [
                None, pa.py_buffer(borders.astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_arrays([
                pa.array(part.doc_ids[row:end], pa.int64(), mask=part.known[row:end] == 0),
                pa.array(starts[row:end] + partition.start, pa.int64()), column], ["doc_id", "start", "ids"])
            row = end


class PackedTokens(DataSource):
    """The format ``packed_tokens``. Writing takes the option ``width``, the bits of an id."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> _Writer:
        system, folder = storage(self.options["path"])
        if system.get_file_info(f"{folder}/{INDEX}").type != fs.FileType.NotFound:
            raise ValueError(f"{folder} already holds token files")
        return _Writer(self.options["path"], int(self.options["width"]))


def tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ids of ``text`` with ``end_id`` behind them, as 32-bit little-endian integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition)
        for batch in batches:
            for low in range(0, len(batch), 256):
                piece = batch.slice(low, 256)
                ids, places = tokenizer.encode(piece.column("text"))
                closed = np.insert(ids.astype("<u4"), places[1:], end_id)
                borders = (places + np.arange(len(places))) * 4
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.Array.from_buffers(
                    pa.large_binary(), len(piece), [None, pa.py_buffer(borders.astype(np.int64).tobytes()),
                                                    pa.py_buffer(closed.tobytes())]).cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of all documents to the new folder ``path``, in ascending order of ``doc_id``.

    Texts are dealt by ranges of ``doc_id`` first and encoded where they are
    written, so ids are never shuffled. Null and empty texts hold the end id
    only. Rows without id come first; rows that share an id follow each other
    in the order of their texts. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    spark.dataSource.register(PackedTokens)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = max(1, (max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)).bit_length())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokenize(ordered, definition, end_id).write.format(FORMAT).mode("append").option("width", width).save(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written folder: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    spark.dataSource.register(PackedTokens)
    return spark.read.format(FORMAT).load(path)
