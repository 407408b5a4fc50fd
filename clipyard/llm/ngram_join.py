"""Documents whose sets of word n-grams overlap almost entirely, found exactly.

Most documents are alone: enough of their n-grams occur nowhere else. Only the
others are compared. Their n-grams are dealt into more parts than two sets that
are alike have differences, so that such sets have a part in common as a whole.
Sets that meet this way form a group; a passage that unlike texts share does not
join them. For a group, the n-grams are put in one order and cut into fragments;
each fragment's overlaps are counted separately and summed per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators.graph import connected_components
from clipyard.session import checkpointed

c = F.col

# Most sets and n-grams in a part of a group, and n-grams in a fragment.
PART_SETS, PART_GRAMS, FRAGMENT = 1024, 1 << 20, 512
# Most rows of a table that is sent to every executor.
BROADCAST_ROWS = 1 << 18


def gram_codes(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams, A-Z as a-z; fewer words are one n-gram, none have none."""
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode().lower().split()
    hashes = np.array([xxh3_64_intdigest(w) for w in words], np.uint64)
    count = len(words) - size + 1 if len(words) > size else min(1, len(words))
    codes = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    return np.unique(codes.view(np.int64))


def part_codes(grams: np.ndarray, least: int) -> np.ndarray:
    """Hashes of the parts of a set of n-grams; sets that are alike have one in common.

    Sizes fall into classes, so that sets that are alike are of one class or of
    two neighbouring ones. For sets that are alike and of which the smaller is in
    a class, the class has one part more than they can have differences. A set
    is dealt into the parts of its own class and into those of the class below.
    """
    first, parts = 1, []
    while first <= len(grams):
        first = 100 * first // least + 1
        parts.append((first - 1) * (100 - least) // least + 1)
    values, codes = grams.view(np.uint64), [np.empty(0, np.uint64)]
    for level in range(max(0, len(parts) - 2), len(parts)):
        sums = np.zeros(parts[level], np.uint64)
        np.add.at(sums, (values % np.uint64(parts[level])).astype(np.int64), values)
        codes.append(sums * np.uint64(0x9E3779B97F4A7C15) + np.arange(parts[level], dtype=np.uint64) + np.uint64(level << 32))
    return np.concatenate(codes).view(np.int64)


def first_grams(n: int, least: int) -> tuple[int, int, int]:
    """How many of a set's n first n-grams, in any order common to all sets, matter to find sets that are alike.

    A set like it lacks fewer than ``prefix`` of its n-grams, so their first
    ``prefix`` n-grams have one in common, and each further one in both heads
    adds another. If ``own`` of a set's first ``head`` n-grams are in no other
    head, too few are left in common and nothing is like it.
    """
    prefix = lambda m: m - -(-least * m // 100) + 1
    further = lambda m: min(prefix(m), m - prefix(m))
    head = prefix(n) + further(n)
    return prefix(n), head, head - further(-(-least * n // 100))


def gram_set(text: Column | str, size: int, least: int, whole: bool) -> Column:
    """A text's set as ``struct<n_shingles, own, code, grams>``: all n-grams, or those of its head only."""

    @F.arrow_udf("struct<n_shingles: bigint, own: bigint, code: bigint, grams: array<bigint>>")
    def read(texts: pa.Array) -> pa.Array:
        from xxhash import xxh3_64_intdigest
        rows, grams = [], []
        for text in texts:
            codes = gram_codes(text.as_py(), size)
            _, head, own = first_grams(len(codes), least)
            rows.append((len(codes), own, xxh3_64_intdigest(codes.tobytes()) - (1 << 63)))
            grams.append(codes if whole else codes[:head])
        offsets = np.cumsum([0] + [len(g) for g in grams])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(grams + [np.empty(0, np.int64)])))
        numbers = np.array(rows, np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([*map(pa.array, numbers.T.copy()), lists], ["n_shingles", "own", "code", "grams"])

    return read(text)


def linked_sets(sets: list[np.ndarray], sides: np.ndarray, least: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others.

    With two different ``sides``, only pairs from both sides are compared; the
    parts themselves are compared elsewhere.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    owner, gram = owner[shared], (np.cumsum(times > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    cuts = np.searchsorted(gram, np.arange(0, (gram[-1] if len(gram) else 0) + 1 + FRAGMENT, FRAGMENT))
    overlap = np.zeros((len(sets), len(sets)))
    for a, b in zip(cuts, cuts[1:]):
        fragment = np.zeros((len(sets), FRAGMENT), np.float32)
        fragment[owner[a:b], gram[a:b] % FRAGMENT] = 1
        overlap += fragment @ fragment.T
    linked = 100 * overlap >= least * (sizes[:, None] + sizes - overlap)
    if sides.min() != sides.max():
        linked &= sides[:, None] != sides
    first = np.full(len(sets), -1)
    for start in range(len(sets)):
        reached = np.array([start]) if first[start] < 0 else []
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(0) & (first < 0))
    return first


def _candidate_groups(sets: DataFrame, least: int) -> DataFrame:
    """Groups ``node, label`` of sets that have a part in common, directly or through others."""

    @F.arrow_udf("array<bigint>")
    def parts(sets: pa.Array) -> pa.Array:
        codes = [part_codes(x.values.to_numpy(), least) for x in sets]
        offsets = np.cumsum([0] + [len(x) for x in codes])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(codes + [np.empty(0, np.int64)])))

    posted = checkpointed(sets.select("first_id", F.explode(parts("grams")).alias("part")))
    hubs = posted.groupBy("part").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).where(c("hub") < c("last"))
    labels = connected_components(posted.join(hubs, "part").select("first_id", "hub").distinct())
    return labels.union(labels.select("label", "label").distinct())


def _links(members: DataFrame, least: int) -> DataFrame:
    """Links ``a, b`` that join all sets of a group that are alike, at most one per set and part of its group.

    Groups over one part's size are cut into parts by a hash; every two parts, and each part with itself, meet once.
    """
    groups = members.groupBy("label").agg(F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n_shingles") / PART_GRAMS)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("first_id"), "parts").cast("int")
    met = (members.join(groups, "label").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), c("parts") - 1)))
           .select("label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "first_id", "grams"))

    def compare(group: pa.Table) -> pa.Table:
        ids = group["first_id"].to_numpy()
        grams = [x.values.to_numpy() for x in group["grams"]]
        first = linked_sets(grams, group["own"].to_numpy(), least)
        joined = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table({"a": ids[joined], "b": ids[first[joined]]})

    return met.groupBy("label", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def alike_documents(docs: DataFrame, size: int = 3, least: int = 90) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``least`` percent, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated
    rows stay. Returns ``doc_id, n_shingles, component_id``: the smallest id of
    the group. Documents without words have no n-grams and are linked with
    nothing, not even each other. Equal sets are merged first, so copies cost
    one comparison. N-grams are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    heads = checkpointed(docs.select("doc_id", gram_set("text", size, least, False).alias("s")).select("doc_id", "s.*"))
    some = heads.where(c("n_shingles") > 0)
    sets = some.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.max("own").alias("enough"))
    own = (some.select("code", F.explode("grams").alias("gram"))
           .groupBy("gram").agg(F.min("code").alias("code"), F.max("code").alias("last")).where(c("code") == c("last"))
           .groupBy("code").agg(F.count("*").alias("own")))
    left = checkpointed(sets.join(own, "code", "left").where(F.coalesce("own", F.lit(0)) < c("enough")).select("code", "first_id"))
    wanted = F.broadcast(left) if left.count() <= BROADCAST_ROWS else left
    texts = docs.join(wanted, c("doc_id") == c("first_id"))
    whole = texts.select("first_id", c("code").alias("wanted"), gram_set("text", size, least, True).alias("s")).select("first_id", "wanted", "s.*")
    # Rows that repeat an id may hold other texts.
    whole = checkpointed(whole.where(c("code") == c("wanted")).dropDuplicates(["code"]))
    members = whole.join(_candidate_groups(whole, least), c("first_id") == c("node"))
    labels = connected_components(_links(members, least))
    groups = sets.join(labels, c("first_id") == c("node"), "left").select("code", F.coalesce("label", "first_id").alias("component_id"))
    found = heads.select("doc_id", "n_shingles", F.when(c("n_shingles") > 0, c("code")).alias("code")).join(groups, "code", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def alike_corpus_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents whose sets of three-word shingles agree by 90 percent."""
    return alike_documents(spark.read.parquet(f"{root}/documents.parquet"))
