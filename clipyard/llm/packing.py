"""Packing documents into full training sequences along a space-filling curve.

Every document gets a small vector, projected to four dimensions; its place on
a Hilbert curve through that space is its sort key. Documents that lie near
each other on the curve are alike, and they are packed next to each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.text_vectors import byte_pair_vector
from clipyard.llm.word_tokens import word_encoder

DIMENSIONS, BITS, VECTOR_BITS = 4, 8, 10
# Ids of the pieces that one partition can number; the partition's own number lies above.
SEQUENCES_PER_PARTITION = 1 << 33

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.list_(pa.int32()))])


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``bits`` bits in each dimension.

    Turns the coordinates, top bit first, into the transposed index by the
    exchanges and inversions of each sub-cube, then Gray-decodes and
    interleaves the bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_key(text: Column | str) -> Column:
    """Place of a text on the Hilbert curve; NULL and empty texts share one place."""

    @F.arrow_udf("bigint")
    def key(texts: pa.Array) -> pa.Array:
        signs = np.random.default_rng(7).choice(np.float32([-1, 1]), (1 << VECTOR_BITS, DIMENSIONS))
        places = np.array([byte_pair_vector(t, VECTOR_BITS) @ signs for t in texts.to_pylist()]).reshape(-1, DIMENSIONS)
        # The projections of unit vectors lie mostly within 3 of 0.
        cells = np.clip((places + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
        return pa.array(hilbert_index(cells, BITS))

    return key(text)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = 4096, with_ids: bool = True) -> DataFrame:
    """Pack every document's tokens, each document closed by ``end_id``, into sequences of ``length``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, a NULL text
    is empty and repeated rows are packed like any other. Returns one row per
    piece of a document: where the piece starts in the document, its length,
    CRC-32, the document's token count, its sequence and offset, and its ``ids``
    (NULL unless ``with_ids``).

    Documents are sorted over the cluster by their place on the curve, equal
    places by id, so that copies spread over partitions. Each partition fills
    its sequences one after another and cuts documents where a sequence is
    full. What is left at its end goes into sequences whose lengths are powers
    of two, so nothing is padded.
    """
    keyed = docs.select("doc_id", "text", curve_key("text").alias("key"))
    ordered = keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        sequence, used, held = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION, 0, []
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                total, start = len(ids) // 4, 0
                while start < total:
                    size = min(total - start, length - used)
                    held.append((doc_id, start, ids[4 * start:4 * (start + size)], total, used))
                    start, used = start + size, used + size
                    if used == length:
                        rows += [_piece(*x, sequence, with_ids) for x in held]
                        sequence, used, held = sequence + 1, 0, []
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_pylist(rows, PIECES)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, PIECES)
        yield pa.RecordBatch.from_pylist(list(_rest(held, used, sequence, with_ids)), PIECES)

    return ordered.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")


def _piece(doc_id: int, start: int, ids: bytes, total: int, offset: int, sequence: int, with_ids: bool) -> dict:
    return {"doc_id": doc_id, "start": start, "length": len(ids) // 4, "ids_crc32": zlib.crc32(ids), "doc_tokens": total,
            "sequence_id": sequence, "offset": offset, "ids": np.frombuffer(ids, "<i4") if with_ids else None}


def _rest(held: list[tuple], used: int, sequence: int, with_ids: bool) -> Iterator[dict]:
    """Cut the last, unfilled sequence into sequences of falling powers of two."""
    begin = 0
    while begin < used:
        end = begin + (1 << ((used - begin).bit_length() - 1))
        for doc_id, start, ids, total, offset in held:
            a, b = max(begin, offset), min(end, offset + len(ids) // 4)
            if a < b:
                part = ids[4 * (a - offset):4 * (b - offset)]
                yield _piece(doc_id, start + a - offset, part, total, a - begin, sequence, with_ids)
        begin, sequence = end, sequence + 1


def packed_pieces(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary, end_id=2,
                          with_ids=False).drop("ids")
