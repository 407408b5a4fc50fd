"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of each ``window`` consecutive
hashes the smallest is kept, the rightmost among equals. Two texts that share
a passage of at least ``gram + window - 1`` characters share a kept hash, and
the kept positions tell where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

GRAM, WINDOW = 8, 8
BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: str, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters; a shorter text is one run.

    Hashes of long runs are put together from those of shorter ones, so the
    whole text takes a few vector operations.
    """
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    gram = min(gram, len(chars))
    if not gram:
        return np.empty(0, np.uint32)
    hashes, size = chars + np.uint64(1), 1
    while size < gram:
        step = min(size, gram - size)
        # The last `step` characters are hashed again with the overlap, which keeps equal runs equal.
        hashes = hashes[:-step] * BASE ** np.uint64(step) + hashes[step:]
        size += step
    return ((hashes ^ (hashes >> np.uint64(29))) * BASE >> np.uint64(32)).astype(np.uint32)


def kept_positions(hashes: np.ndarray, window: int) -> np.ndarray:
    """Ascending positions of the rightmost smallest hash of every window."""
    # The position, counted down, sits below the hash: among equal hashes the rightmost is smallest.
    low = np.uint64(0xFFFFFFFF)
    best = (hashes.astype(np.uint64) << np.uint64(32)) | (low - np.arange(len(hashes), dtype=np.uint64))
    size, window = 1, min(window, len(hashes))
    while size < window:
        step = min(size, window - size)
        best = np.minimum(best[:-step], best[step:])
        size += step
    positions = (low - (best & low)).astype(np.int64)
    return positions[np.flatnonzero(np.diff(positions, prepend=-1))]


def fingerprint(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text and their positions, as ``struct<positions, hashes>``.

    NULL and empty texts keep none; equal texts have equal fingerprints.
    """

    @F.arrow_udf("struct<positions: array<int>, hashes: array<bigint>>")
    def select(texts: pa.Array) -> pa.Array:
        positions, hashes = [], []
        for text in texts.to_pylist():
            found = gram_hashes(text or "", gram)
            positions.append(kept_positions(found, window))
            hashes.append(found[positions[-1]])
        ends = pa.array(np.cumsum([0] + [len(x) for x in positions]), pa.int32())
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(join(positions, np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(join(hashes, np.int64)))], ["positions", "hashes"])

    return select(text)


def fingerprint_text(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for every kept hash, in text order."""
    return F.concat_ws("", F.transform(found["hashes"], lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of the distinct hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    shared, either = F.size(F.array_intersect(a["hashes"], b["hashes"])), F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, 1.0).otherwise(shared / either)


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and likenesses to both neighbours.

    ``pairs`` has ``doc_id``, ``text``, ``edited_text`` and ``next_text``; a NULL
    text counts as empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints as text, and how alike the text's fingerprint is to the edited
    and to the next text's.
    """
    texts = {"own": "text", "edited": "edited_text", "next": "next_text"}
    found = pairs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                         F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
                         *[fingerprint(x).alias(name) for name, x in texts.items()])
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprint_text(c("own")).alias("fingerprint"),
                        fingerprint_text(c("edited")).alias("edited_fingerprint"),
                        likeness(c("own"), c("edited")).alias("near_edited"), likeness(c("own"), c("next")).alias("near_next"))
