"""Chat transcripts as token ids with a loss mask.

Turns are put together from tokens, not from text: role and text are encoded
by themselves and set between reserved ids that no text can produce. The
rendered form writes those ids as control strings, so control strings within
a text are escaped, which can be undone exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rendered forms of the reserved ids, which follow the vocabulary's own ids in this order.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")

# Strings that this or another common template gives a meaning.
CONTROL = re.compile(r"([<\[])(\\*)(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)")

# Longest stretch encoded at once; longer texts are encoded in several.
PIECE_CHARS = 20_000


def escape(text: str) -> str:
    """Put one more backslash into each control string, behind its first character."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("chat", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    for at in range(0, len(text), PIECE_CHARS):
        ids += encoding.encode_ordinary(text[at:at + PIECE_CHARS])
    return ids


def assemble(encoding: tiktoken.Encoding, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids and loss mask of a run of turns, and where each turn starts.

    The mask is the running sum of +1 where an assistant's text begins and -1
    behind the id that ends it.
    """
    turn, text_mark, end = range(encoding.n_vocab, encoding.n_vocab + 3)
    ids: list[int] = []
    starts, steps = [0], []
    for role, text in zip(roles, texts, strict=True):
        ids += [turn, *_encode(encoding, escape(role)), text_mark]
        begin = len(ids)
        ids += [*_encode(encoding, escape(text)), end]
        if role == "assistant":
            steps.append((begin, len(ids)))
        starts.append(len(ids))
    change = np.zeros(len(ids) + 1, np.int8)
    for begin, behind in steps:
        change[begin] += 1
        change[behind] -= 1
    return np.array(ids, np.int32), np.cumsum(change, dtype=np.int8)[:-1], np.array(starts, np.int32)


def read_turn(encoding: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask and rendered length of one formatted turn."""
    inner = int(np.flatnonzero(ids == encoding.n_vocab + 1)[0])
    role, text = encoding.decode(ids[1:inner].tolist()), encoding.decode(ids[inner + 1:-1].tolist())
    learned = encoding.decode(ids[(mask == 1) & (ids < encoding.n_vocab)].tolist())
    return unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, MARKS))


def _vocabulary(folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def format_chats(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per turn with its ``ids`` and, for each id, whether the model learns from it.

    ``turns`` holds conv_id, turn, role and text. Null roles and texts count as
    empty; repeated turns are kept. A conversation is the ids of its turns in
    the order of turn, then role, then text. The vocabulary file is read once
    on the driver, from ``tokenizer_dir`` or else the folder named by the
    environment variable TOKENIZER_DIR.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            ids, mask, starts = assemble(encoding, batch["role"].to_pylist(), batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.ListArray.from_arrays(starts, ids),
                 pa.ListArray.from_arrays(starts, mask)], ["conv_id", "turn", "role", "ids", "loss_mask"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(encode, "conv_id long, turn long, role string, ids array<int>, loss_mask array<tinyint>")


def summarise_chats(chats: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Conversations are sorted on disk if need be and read as a stream, so one of
    any length takes no more memory than its longest turns.
    """
    ranks = chats.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer_dir))
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current, out = _encoding(ranks.value), None, []

        def flush() -> pa.RecordBatch:
            rows = [(k, n, h.hexdigest(), loss, g.hexdigest(), size) for k, n, h, loss, g, size in out]
            out.clear()
            names = [part.split()[0] for part in schema.split(", ")]
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], target)

        target = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            for conv, ids, mask in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["loss_mask"], strict=True):
                role, text, learned, size = read_turn(encoding, ids.values.to_numpy(), mask.values.to_numpy())
                if current is None or current[0] != conv:
                    if current is not None:
                        out.append(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += size
            if out:
                yield flush()
        if current is not None:
            out.append(current)
            yield flush()

    ordered = chats.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "ids")
    return ordered.select("conv_id", "ids", "loss_mask").mapInArrow(digest, schema)


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and return a digest of each, read back from the formatted tokens."""
    return summarise_chats(format_chats(conversations, tokenizer_dir), tokenizer_dir)
