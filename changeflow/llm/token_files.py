"""Token ids in seekable zstandard files: one frame per document, a seek table at the end.

A file is a run of independent frames followed by the seek table of the
public zstandard seekable format, with a checksum for each frame, so any
zstandard tool can decompress it and a reader can fetch one document without
touching the others.  The first frame is a skippable one that lists the
document ids.  Ids are little-endian unsigned 32-bit integers.

Files are written by Spark's own text sink, one row a file, which puts them
wherever Spark can write and leaves no half-written file when a task fails.
The sink ends every file with its line separator; here that is the magic
number that ends a seek table.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import lookup, ship_package, stored
from .word_cache import WordCache
from .words import bytes_of, range_hashes, slices, split_words

FILE_BYTES = 8 << 20
SEEK_TABLE_END = "±ê\u0092\u008f"  # 0x8F92EAB1, little-endian, in Latin-1
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E

_caches: dict[str, WordCache] = {}


def word_encoder(tokenizer_file: str) -> WordCache:
    """The worker's cache for a tokenizer file of the tokenizers library."""
    if tokenizer_file not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids: list[int] = []
            counts = np.zeros(len(words), np.int64)
            for k in range(0, len(words), 4096):
                found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words[k : k + 4096]], add_special_tokens=False)
                for i, e in enumerate(found, k):
                    own = e.ids
                    counts[i] = len(own)
                    ids += own
            return np.array(ids, np.int32), counts

        _caches[tokenizer_file] = WordCache(encode)
    return _caches[tokenizer_file]


LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
STOP = np.isin(np.arange(256), np.frombuffer(b".,", np.uint8))


def encode_texts(texts: pa.Array, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every whole text, one after another, and each text's range of them.

    For tokenizers that drop white space and split letters from punctuation:
    a full stop or comma after a letter is then a word of its own.
    """
    words = split_words(texts)
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    cut = (ends - starts > 1) & STOP[data[ends - 1]] & LETTER[data[np.maximum(ends - 2, 0)]]
    order = np.cumsum(np.concatenate([[0], 1 + cut]))
    all_starts, all_ends = np.empty(order[-1], np.int64), np.empty(order[-1], np.int64)
    all_starts[order[:-1]], all_ends[order[:-1]] = starts, ends - cut
    all_starts[order[:-1][cut] + 1], all_ends[order[:-1][cut] + 1] = ends[cut] - 1, ends[cut]
    ids, at = cache.lookup(data, all_starts, all_ends, range_hashes(data, all_starts, all_ends))
    return ids, at[order[words.rows]]


def _frames(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_encoder(tokenizer_file)
        pack = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True).compress
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = encode_texts(part.column("text"), cache)
                frames, sizes, sums = [], [], []
                for a, b in zip(at[:-1], at[1:], strict=True):
                    raw = np.append(ids[a:b], end_id).astype("<u4").tobytes()
                    frames.append(pack(raw))
                    sizes.append(len(raw))
                    sums.append(xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_hash"), pa.array(frames, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], ["id", "text_hash", "frame", "raw_bytes", "checksum"])

    return run


def pack_file(ids: list[int | None], frames: list[bytes], sizes: list[int], sums: list[int], place: tuple[int, int]) -> bytes:
    """A whole file but for the four bytes that end its seek table."""
    listed = struct.pack("<qqq", len(ids), *place) + np.array([i or 0 for i in ids], "<i8").tobytes() + np.array([i is None for i in ids], np.uint8).tobytes()
    head = struct.pack("<II", SKIPPABLE, len(listed)) + listed
    entries = np.array([[len(head), 0, 0], *zip(map(len, frames), sizes, sums, strict=True)], "<u4").tobytes()
    table = struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IB", len(frames) + 1, 0x80)
    return b"".join([head, *frames, table])


def open_file(content: bytes) -> tuple[list[int | None], np.ndarray, tuple[int, int]]:
    """Document ids, seek entries (offset, length, raw length, checksum) and place of a file in its dataset."""
    count, flags, magic = struct.unpack("<IBI", content[-9:])
    if magic != 0x8F92EAB1 or flags != 0x80:
        raise ValueError("not a seekable token file")
    entries = np.frombuffer(content, "<u4", 3 * count, len(content) - 9 - 12 * count).reshape(count, 3).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(entries[:-1, 0])])
    n, *place = struct.unpack_from("<qqq", content, 8)
    ids = np.frombuffer(content, "<i8", n, 32)
    missing = np.frombuffer(content, np.uint8, n, 32 + 8 * n)
    return [None if m else int(i) for i, m in zip(ids, missing, strict=True)], np.column_stack([offsets, entries])[1:], (place[0], place[1])


def read_frame(content: bytes, entry: np.ndarray) -> np.ndarray:
    """One document's ids; raises when its checksum does not match."""
    offset, length, size, checksum = map(int, entry)
    raw = zstandard.ZstdDecompressor().decompress(content[offset : offset + length], max_output_size=size)
    if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
        raise ValueError(f"damaged frame at byte {offset}")
    return np.frombuffer(raw, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to new files under ``path``, in ascending order of document id.

    Every document ends with ``end_id``; null and empty texts have only that.
    Null ids come first; rows that repeat an id are all written, in the order
    of a hash of their texts.  Other columns are ignored.  An empty table
    writes no document.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    frames = stored(rows.mapInArrow(_frames(tokenizer_file, end_id), "id long, text_hash long, frame binary, raw_bytes long, checksum long"), "frames")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, held = TaskContext.get().partitionId(), 0, []
        total = 0

        def closed() -> pa.RecordBatch:
            columns = list(map(list, zip(*held, strict=True)))
            content = pack_file(*columns, (partition, number))
            offsets = pa.py_buffer(np.array([0, len(content)], np.int32).tobytes())
            return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), 1, [None, offsets, pa.py_buffer(content)])], ["value"])

        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("id", "frame", "raw_bytes", "checksum")], strict=True):
                held.append(row)
                total += len(row[1])
                if total >= FILE_BYTES:
                    yield closed()
                    held, total, number = [], 0, number + 1
        if held:
            yield closed()

    ordered = frames.repartitionByRange("id", "text_hash").sortWithinPartitions("id", "text_hash")
    sink = ordered.mapInArrow(files, "value string").write.option("maxRecordsPerFile", 1)
    sink.option("encoding", "ISO-8859-1").option("lineSep", SEEK_TABLE_END).text(path)


def _contents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 4").select("content")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of token files: ``doc_id`` and ``ids``.  With ``doc_ids``, only their frames are decompressed."""
    ship_package(spark)
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = content.as_py()
                listed, entries, _ = open_file(raw)
                for i, entry in zip(listed, entries, strict=True):
                    if wanted is None or i in wanted:
                        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([read_frame(raw, entry).astype(np.int64)], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return _contents(spark, path).mapInArrow(run, "doc_id long, ids array<long>")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a set of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole set;
    every frame is decompressed and checked.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = content.as_py()
                listed, entries, (partition, number) = open_file(raw)
                counts = entries[:, 2] // 4
                n = len(listed)
                sums = [zlib.crc32(read_frame(raw, e).tobytes()) for e in entries]
                values = [pa.array([partition] * n, pa.int64()), pa.array([number] * n, pa.int64()), pa.array(listed, pa.int64()), pa.array(np.cumsum(counts) - counts), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(values, ["partition", "number", "doc_id", "before", "n_tokens", "ids_crc32"])

    found = stored(_contents(spark, path).mapInArrow(run, "partition long, number long, doc_id long, before long, n_tokens long, ids_crc32 long"), "token-index")
    totals = found.groupBy("partition", "number").agg(F.sum("n_tokens").alias("n"))
    by_partition = totals.groupBy("partition").agg(F.sum("n").alias("n"))
    # Files are counted within their partition, and partitions against each other: a few numbers each.
    firsts = by_partition.selectExpr("partition", "sum(n) over (order by partition) - n as first")
    starts = totals.selectExpr("partition", "number", "sum(n) over (partition by partition order by number) - n as inner").join(firsts, "partition")
    starts = starts.select("partition", "number", (F.col("first") + F.col("inner")).alias("file_start"))
    return lookup(found, starts, ["partition", "number"], salts=1).select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
