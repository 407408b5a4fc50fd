"""Byte-level BPE encoding with a transducer, and streaming decoding.

A rank file fixes one encoding for every piece of text. The last token of that
encoding, for each prefix of a piece, follows from the tokens that end just
before it: a token may follow another exactly when merging their joined bytes
gives back these two. So a piece can be read once, byte by byte, with a finite
set of open ends. Sets met before are states of an automaton whose transitions
are looked up; new ones are worked out when they first occur. Tokens are final,
and leave the buffer, as soon as a single open end remains.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Split pattern published with the vocabularies: contractions, words, numbers, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bounds of a worker's memory; a full table is emptied and filled anew.
KEPT_STATES, KEPT_PIECES, KEPT_PAIRS = 250_000, 400_000, 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks by their bytes, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class BpeTransducer:
    """Encodes and decodes by one rank file and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        self._split = regex.compile(pattern).findall
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._nodes, self._rank_at = {}, [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self._nodes:
                    self._nodes[key] = len(self._rank_at)
                    self._rank_at.append(None)
                node = self._nodes[key]
            self._rank_at[node] = rank
        self._inner = {key >> 8 for key in self._nodes}
        self._pairs, self._pieces, self._edges = {}, {}, ({}, {})
        self._forget_states()

    def _forget_states(self) -> None:
        # A state maps a byte to (next state, last token, its length, whether all before is final). Its open ends,
        # (node reached, token before, distance back), are kept under None.
        self._start = {None: ((0, None, 0),)}
        self._states = {self._start[None]: self._start}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text, each match of the pattern encoded alone."""
        pieces, kept = self._split(text), self._pieces
        try:
            return np.frombuffer(b"".join([kept[x] for x in pieces]), np.int32)
        except KeyError:
            pass
        if len(kept) > KEPT_PIECES:
            kept.clear()
        if len(self._states) > KEPT_STATES:
            self._forget_states()
        for piece in pieces:
            if piece not in kept:
                data = piece.encode()
                kept[piece] = array("i", [self._ranks[data]] if data in self._ranks else self._read(data)).tobytes()
        return np.frombuffer(b"".join([kept[x] for x in pieces]), np.int32)

    def _read(self, data: bytes) -> list[int]:
        """Run the automaton over one piece; long pieces give out their final tokens on the way."""
        done, steps, state = [], [], self._start
        for begin in range(0, len(data), 1024):
            waiting = len(steps)
            for byte in data[begin:begin + 1024]:
                step = state.get(byte) or self._step(state, byte)
                steps.append(step)
                state = step[0]
            # None of the waiting steps is final, so only new ones are looked at.
            final = next((i for i in range(len(steps), waiting, -1) if steps[i - 1][3]), 0)
            if final:
                done += self._settle(steps[:final])
                steps = steps[final:]
        return done + self._settle(steps)

    @staticmethod
    def _settle(steps: list[tuple]) -> list[int]:
        """Follow the last tokens of the prefixes back to the first of these bytes."""
        at, tokens = len(steps), []
        while at > 0:
            _, token, length, _ = steps[at - 1]
            tokens.append(token)
            at -= length
        return tokens[::-1]

    def _step(self, state: dict, byte: int) -> tuple[dict, int, int, bool]:
        """Work out a transition when it first occurs, and keep it."""
        longer, last, nodes, inner = [], None, self._nodes, self._inner
        for node, before, back in state[None]:
            node = nodes.get(node << 8 | byte)
            if node is not None:
                back += 1
                if node in inner:
                    longer.append((node, before, back))
                if last is None:
                    token = self._rank_at[node]
                    if token is not None and self._may_follow(before, token):
                        last = (token, back)
        open_ends = ((0, last[0], 0), *longer)
        following = self._states.get(open_ends)
        if following is None:
            following = self._states[open_ends] = {None: open_ends}
        state[byte] = step = (following, *last, not longer)
        return step

    def _may_follow(self, before: int | None, token: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again.

        It does unless, while both are being built, the part at the end of the
        first and the part at the start of the second merge across the border:
        their joined rank comes before the ranks at which each would grow
        inside its own token. Among equal ranks the leftmost merge goes first.
        """
        if before is None:
            return bool(self._parts_at(token, 0))
        pair = before << 20 | token
        if pair not in self._pairs:
            if len(self._pairs) > KEPT_PAIRS:
                self._pairs.clear()
            ends, starts, rank_of = self._parts_at(before, 1), self._parts_at(token, 0), self._ranks.get
            crossed = (rank_of(end + start, 1 << 20) < min(end_grows, start_grows + 1)
                       for end, end_grows in ends for start, start_grows in starts)
            self._pairs[pair] = bool(ends and starts) and not any(crossed)
        return self._pairs[pair]

    def _parts_at(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Parts that stand at the start (0) or end (1) of a token while it is built, with the rank that ends each.

        Empty if merging the token's bytes does not give the token.
        """
        kept = self._edges[side]
        if token not in kept:
            parts, grows, built = [], 1 << 20, self._tokens[token]
            whole = self._merge(built, 1)
            while whole and len(built) > 1:
                parts.append((built, grows))
                grows, built = self._ranks[built], self._merge(built, 2)[side]
            kept[token] = parts + [(built, grows)] if whole else []
        return kept[token]

    def _merge(self, data: bytes, left: int) -> list[bytes]:
        """Merge bytes, lowest rank first and leftmost among equals, until ``left`` parts remain.

        Gives nothing if they do not come together that far.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > left:
            rank, at = min((self._ranks.get(parts[i] + parts[i + 1], 1 << 20), i) for i in range(len(parts) - 1))
            if rank == 1 << 20:
                return []
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, in blocks that end with a complete character.

        Bytes of a character may be spread over tokens; an incremental UTF-8
        decoder holds them back. Bytes that are not UTF-8 become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while block := [self._tokens[x] for x in islice(ids, 1024)]:
            yield decoder.decode(b"".join(block))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> BpeTransducer:
    """The worker's transducer for a rank file, built once."""
    return BpeTransducer(read_ranks(path))


def encode_text(text: Column | str, rank_file: str) -> Column:
    """Token ids of a text as ``array<int>``; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        one, parts = transducer(rank_file).encode, []
        for text in texts.to_pylist():
            parts.append(one(text or ""))
        ends = np.cumsum([0] + [len(x) for x in parts])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, np.empty(0, np.int32)])))

    return encode(text)


def decode_ids(ids: Column | str, rank_file: str) -> Column:
    """Text of an array of token ids; NULL gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        one = transducer(rank_file).decode
        return pa.array(["".join(one(x.values.to_pylist())) if x.is_valid else "" for x in arrays], pa.string())

    return decode(ids)


def round_trip(text: Column | str, rank_file: str) -> Column:
    """Encode a text and decode its ids again, in one pass that keeps only counts and digests.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pa.Array) -> pa.Array:
        bpe, rows = transducer(rank_file), []
        for text in texts.to_pylist():
            ids, decoded = bpe.encode(text or ""), sha256()
            for part in bpe.decode(ids.tolist()):
                decoded.update(part.encode())
            rows.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), decoded.hexdigest()))
        counts, own, back = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(own, pa.string()), pa.array(back, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encoding_round_trip(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of all documents, digests of their ids and of the text decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", round_trip("text", rank_file).alias("found")).select("doc_id", "found.*")
