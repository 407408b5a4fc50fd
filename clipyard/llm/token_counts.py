"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length. Suffix sums over that histogram then
answer, for any limit, how many documents reach it, how many tokens they hold
and how many remain when every document is cut there.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.llm.word_tokens import word_encoder
from clipyard.session import checkpointed

c = F.col

# Lengths per block of the two-level suffix sums.
BLOCK = 1024


def token_count(text: Column | str, vocabulary: str) -> Column:
    """Number of tokens of a text; NULL and empty texts have 0."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode = word_encoder(vocabulary).encode
        return pa.array([len(encode(t)) // 4 for t in texts.to_pylist()], pa.int64())

    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Suffix sums over the documents' lengths, one row per length that occurs.

    ``lengths`` has a column ``n_tokens``; other columns are ignored and NULL
    lengths left out. Returns for each length L: ``documents`` of that length,
    ``tokens`` in them, ``documents_within`` (at most L tokens long),
    ``documents_at_least`` and ``tokens_at_least`` (L tokens or longer),
    ``tokens_cut`` (all tokens left when every document is cut to L) and
    ``quantile`` (share of documents within L).

    The counts are checkpointed, so that lengths are worked out once. Sums run inside blocks of lengths and over one row per block, so no task
    sees more than a block or the list of blocks.
    """
    counts = checkpointed(lengths.where(c("n_tokens").isNotNull()).groupBy("n_tokens")
              .agg(F.count("*").alias("documents"))
              .withColumn("tokens", c("n_tokens") * c("documents"))
              .withColumn("block", F.floor(c("n_tokens") / BLOCK)))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(c("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select("block", *[F.coalesce(F.sum(f"block_{x}").over(above), F.lit(0)).alias(f"later_{x}")
                                     for x in ("documents", "tokens")],
                          F.sum("block_documents").over(Window.partitionBy()).alias("all_documents"),
                          F.sum("block_tokens").over(Window.partitionBy()).alias("all_tokens"))
    from_here = Window.partitionBy("block").orderBy(c("n_tokens").desc())
    sums = (counts.join(later, "block")
            .withColumn("documents_at_least", c("later_documents") + F.sum("documents").over(from_here))
            .withColumn("tokens_at_least", c("later_tokens") + F.sum("tokens").over(from_here)))
    within = c("all_documents") - c("documents_at_least") + c("documents")
    return sums.select(
        "n_tokens", "documents", "tokens", within.alias("documents_within"), "documents_at_least", "tokens_at_least",
        (c("all_tokens") - c("tokens_at_least") + c("n_tokens") * c("documents_at_least")).alias("tokens_cut"),
        (within / c("all_documents")).alias("quantile"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents that reach each context limit and the tokens left when all are cut there.

    Reads the answer off the next longer length that occurs: between two
    lengths only the documents that are longer lose tokens.
    """
    def at(limit: int) -> list[Column]:
        longer = c("n_tokens") >= limit
        reach = F.coalesce(F.max(F.when(longer, c("documents_at_least"))), F.lit(0))
        shorter = F.coalesce(F.sum(F.when(~longer, c("tokens"))), F.lit(0))
        return [F.lit(limit).cast("bigint").alias("limit"), reach.alias("documents_at_least"),
                (shorter + limit * reach).alias("tokens_cut")]

    answers = histogram.agg(F.array(*[F.struct(*at(x)) for x in limits]).alias("answers"))
    return answers.select(F.inline("answers"))


def corpus_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Length histogram with suffix sums of all documents."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return length_histogram(docs.select(token_count("text", vocabulary).alias("n_tokens")))
