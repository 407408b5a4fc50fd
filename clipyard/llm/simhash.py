"""Near duplicates by SimHash fingerprints and bit-sliced comparison.

Two fingerprints within the bit distance agree on several of the blocks their
bits are cut into. Fingerprints that agree on a choice of blocks meet in a
group; a group's fingerprints are compared many at a time on vertical bit
planes. Groups yield links along a tree, never all their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.graph import connected_components
from clipyard.session import checkpointed

c = F.col

# Most fingerprints of a group that one row holds; larger groups are cut into parts, compared two by two.
PART = 4096
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed ``bigint``.

    A-Z become a-z; words are runs without ASCII white space. A text of fewer
    words is one shingle; one without words, or NULL, has fingerprint 0. Every
    shingle counts as often as it occurs; a bit is 1 if more than half of the
    shingles' XXH64 values (seed 42) have it.
    """

    @F.arrow_udf("bigint")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return sign(text)


def _fingerprint(text: str | None, shingle: int) -> int:
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0] + (ends[:len(last) - 1] + 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 65536):
        hashes = [xxh64_intdigest(line[a:b], 42) for a, b in zip(first[at:at + 65536], last[at:at + 65536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """For each of the ``left`` 64-bit values, a 64-bit mask per 64 ``right`` values of those within ``radius`` bits.

    The right side is stored as 64 bit planes, so one word holds one bit of 64
    values. Each plane adds its differences to counters that are themselves
    bit planes, by carry-save addition; a counter that passes the radius stays
    marked. Words whose 64 values are all marked are abandoned.
    """
    words = -(-len(right) // 64)
    bits = np.unpackbits(right.view(np.uint8), bitorder="little").reshape(-1, 64)
    padded = np.zeros((words * 64, 64), np.uint8)
    padded[:len(right)] = bits
    planes = np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view(np.uint64)
    used = np.full(words, ALL)
    if len(right) % 64:
        used[-1] = np.uint64((1 << len(right) % 64) - 1)
    result = np.zeros((len(left), words), np.uint64)
    rows, columns = np.divmod(np.arange(len(left) * words), words)
    # Counters start so that the top plane is reached when the count passes the radius.
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full(len(rows), ALL if start >> i & 1 else np.uint64(0)) for i in range(width)]
    over = ~used[columns]
    for plane in range(64):
        carry = planes[plane][columns] ^ (np.uint64(0) - ((left[rows] >> np.uint64(plane)) & np.uint64(1)))
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if plane % 8 == 7:
            live = np.flatnonzero(over != ALL)
            if len(live) < 0.8 * len(rows):
                rows, columns, over = rows[live], columns[live], over[live]
                counters = [x[live] for x in counters]
            if not len(rows):
                return result
    result[rows, columns] = ~over
    return result


def link_tree(ids: np.ndarray, prints: np.ndarray, sides: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between fingerprints within ``radius`` bits that join all that are connected, at most one per fingerprint.

    With two different ``sides``, only pairs from both sides are compared; the
    parts themselves are compared elsewhere.
    """
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    order = np.argsort(sides, kind="stable")
    cut = np.searchsorted(sides[order], sides[order[-1]])
    left, right = (order, order) if cut == 0 else (order[:cut], order[cut:])
    links = []
    for at in range(0, len(left), 256):
        some = left[at:at + 256]
        near = close_pairs(prints[some], prints[right], radius)
        for i, word in zip(*np.nonzero(near)):
            mask = int(near[i, word])
            while mask:
                low = mask & -mask
                mask ^= low
                a, b = root(int(some[i])), root(int(right[64 * word + low.bit_length() - 1]))
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((int(ids[a]), int(ids[b])))
    return links


def block_masks(count: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` bits agree on at least one.

    64 bits in ``radius + g`` blocks: at least g blocks are equal. g grows with
    the number of fingerprints, so that chance groups stay small.
    """
    equal = 1
    while count >> (64 * equal // (radius + equal)) > PART // 4 and equal < 8:
        equal += 1
    edges = [round(64 * i / (radius + equal)) for i in range(radius + equal + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(x) - (1 << 64) * (sum(x) >> 63) for x in combinations(blocks, equal)]


def near_duplicate_groups(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits, directly or through others.

    ``prints`` has ``doc_id`` and ``fingerprint``; rows that repeat an id are
    kept. Returns ``doc_id, fingerprint, component_id``: the smallest id of the
    group. Equal fingerprints are merged first, so copies cost one comparison.
    """
    prints = checkpointed(prints.select("doc_id", "fingerprint"))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    masks = F.array(*[F.lit(m).cast("bigint") for m in block_masks(distinct.count(), radius)])
    grouped = (distinct.select("*", F.posexplode(masks).alias("choice", "mask"))
               .withColumn("key", c("fingerprint").bitwiseAND(c("mask"))).drop("mask"))
    # Groups over one part's size are cut into parts by a hash; every two parts, and each part with itself, meet once.
    large = grouped.groupBy("choice", "key").agg(F.count("*").alias("n")).where(c("n") > 1)
    parts = F.ceil(2 * c("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    met = (grouped.join(large, ["choice", "key"])
           .select("choice", "key", "first_id", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
           .groupBy("choice", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
           .agg(F.collect_list(F.struct("first_id", "fingerprint", "own")).alias("members")))

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        found = []
        for group in groups:
            ids, values, sides = (x.to_numpy() for x in group.values.flatten())
            found.append([{"a": a, "b": b} for a, b in link_tree(ids, values.view(np.uint64), sides, radius)])
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    near = met.where(F.size("members") > 1).select(F.inline(links("members")))
    labels = connected_components(near)
    groups = distinct.join(labels, c("first_id") == c("node"), "left").select(
        "fingerprint", F.coalesce("label", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash and near-duplicate group of every document: four-word shingles, at most four differing bits."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    groups = near_duplicate_groups(docs.select("doc_id", simhash("text", 4).alias("fingerprint")), radius=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
