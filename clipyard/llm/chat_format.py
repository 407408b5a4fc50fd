"""Chat conversations as token sequences with a loss mask.

Role and text of every turn are encoded on their own and put between reserved
ids above the vocabulary, which no text can produce. The readable form of a
reserved id is a control string such as ``<|turn|>``; where a text contains
one, a backslash is added inside, and removed again when reading.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.byte_bpe import PATTERN, read_ranks

c = F.col

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")


def escape(text: str) -> str:
    """Make sure that a text holds no control string; reversible for every text."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class ChatTemplate:
    """Encodes turns by a rank file and reads them back."""

    def __init__(self, rank_file: str):
        import tiktoken
        ranks = read_ranks(rank_file)
        self._encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.turn, self.text, self.end = (max(ranks.values()) + 1 + i for i in range(3))

    def assemble(self, turns: list[tuple[str | None, str | None]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a conversation of (role, text) and the mask of the ids to learn: the assistant's texts."""
        parts, learned = [], []
        for role, text in turns:
            encoded = [self._encoding.encode_ordinary(escape(x or "")) for x in (role, text)]
            parts += [[self.turn], encoded[0], [self.text], encoded[1], [self.end]]
            learned += [0, 0, 0, int(role == "assistant"), 0]
        ends = np.cumsum([0] + [len(x) for x in parts])
        # Each learned part adds 1 at its start and takes it off at its end; the running sum is the mask.
        edges = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(edges, ends[:-1], learned)
        np.subtract.at(edges, ends[1:], learned)
        return np.concatenate([*parts, []]).astype(np.int32), np.cumsum(edges[:-1]) > 0

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids without reserved ones, unescaped."""
        return unescape(self._encoding.decode_bytes(ids.tolist()).decode())

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of every turn."""
        starts, middles, ends = (np.flatnonzero(ids == x) for x in (self.turn, self.text, self.end))
        return [(self.decode(ids[a + 1:b]), self.decode(ids[b + 1:e])) for a, b, e in zip(starts, middles, ends)]

    def learned_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Text of every unbroken run of learned ids."""
        edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        return [self.decode(ids[a:b]) for a, b in zip(edges[::2], edges[1::2])]

    def render(self, ids: np.ndarray) -> str:
        """The readable form, with control strings for reserved ids."""
        names = dict(zip((self.turn, self.text, self.end), CONTROLS))
        cuts = np.flatnonzero(ids >= self.turn).tolist()
        text = lambda a, b: self._encoding.decode_bytes(ids[a:b].tolist()).decode()
        return "".join(names[int(ids[a])] + text(a + 1, b) for a, b in zip(cuts, cuts[1:] + [len(ids)]))


@lru_cache(maxsize=2)
def chat_template(rank_file: str) -> ChatTemplate:
    """The worker's template for a rank file, loaded once."""
    return ChatTemplate(rank_file)


def format_conversations(turns: DataFrame, rank_file: str) -> DataFrame:
    """One training sequence per conversation: ``conv_id`` and ``example``, a struct of ``input_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns follow each other by ``turn`` (NULL first), equal ones by role
    and text; repeated rows stay repeated. A NULL role or text is empty.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    @F.arrow_udf("struct<input_ids: array<int>, loss_mask: array<boolean>>")
    def assemble(conversations: pa.Array) -> pa.Array:
        template = chat_template(rank_file)
        made = [template.assemble([(x["role"], x["text"]) for x in turns]) for turns in conversations.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in made], pa.list_(pa.int32())),
                                           pa.array([x for _, x in made], pa.list_(pa.bool_()))], ["input_ids", "loss_mask"])

    return grouped.select("conv_id", assemble("turns").alias("example"))


def read_back(formatted: DataFrame, rank_file: str) -> DataFrame:
    """Digests of what formatted conversations hold, read from their ids and masks alone.

    ``turns_sha256`` covers role and text of every turn, a line feed after each;
    ``loss_chars`` and ``loss_sha256`` the learned texts joined without a gap;
    ``formatted_chars`` is the length of the readable form.
    """
    schema = "n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint"

    @F.arrow_udf(f"struct<{schema}>")
    def digest(examples: pa.Array) -> pa.Array:
        template, rows = chat_template(rank_file), []
        for one, mask in zip(*examples.flatten()):
            one, mask = one.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            turns, learned = template.read(one), "".join(template.learned_texts(one, mask))
            rows.append({"n_turns": len(turns), "turns_sha256": sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(),
                         "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                         "formatted_chars": len(template.render(one))})
        return pa.array(rows, pa.struct([(k, pa.string() if "sha" in k else pa.int64()) for k in (x.split(":")[0] for x in schema.split(", "))]))

    return formatted.select("conv_id", digest("example").alias("found")).select("conv_id", "found.*")


def formatted_conversations(turns: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Format conversations and report what their sequences hold."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_back(format_conversations(turns, rank_file), rank_file)
