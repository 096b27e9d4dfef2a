"""Render conversations as training text with a loss mask aligned to tokens.

A conversation is rendered whole and encoded once with character offsets. The
spans of its assistant turns and of its tokens are both sorted, so a binary search
finds the tokens of each turn. Control strings inside texts are escaped with a
backslash, which ``unescape`` takes out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that a model or a template of a common family reads as control tokens.
CONTROL = (TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# What follows each first character; a pattern that starts with a plain character is found quickly.
_RESTS = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in "<["}
_ESCAPE = re.compile("|".join(rf"{re.escape(first)}(?=\\*(?:{rests}))" for first, rests in _RESTS.items()))
_UNESCAPE = re.compile("|".join(rf"{re.escape(first)}\\(?=\\*(?:{rests}))" for first, rests in _RESTS.items()))
# How the byte-level vocabulary splits a text before it merges bytes. The bound on white space
# keeps the matcher's stack small; only longer runs are split by it.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"
ROWS_OUT = 500


def escape(text: str) -> str:
    """The text with a backslash after the first character of each control string, escaped ones included."""
    return _ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda found: found[0][0], text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int, str]]]:
    """The conversation as one text, and the span and role of each turn's words in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body), role))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation, as (role, text)."""
    turns = (part.removesuffix(END).partition(TEXT) for part in rendered.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Marks the tokens that lie inside one of the sorted spans."""
    mask = np.zeros(len(starts), bool)
    if spans:
        first = np.searchsorted(starts, [s for s, _ in spans], "left")
        last = np.searchsorted(ends, [e for _, e in spans], "right")
        for a, b in zip(first, last):
            mask[a:b] = True
    return mask


def masked_text(rendered: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped text under the mask, run by run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype("int8")))
    return "".join(unescape(rendered[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2]))


class ChatEncoder:
    """A byte-level tokenizer with the template's markers as tokens of their own, so that none crosses a turn's edge."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.markers = {marker: max(ranks.values()) + 2 + i for i, marker in enumerate((TURN, TEXT, END))}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.markers)
        self.sizes = np.zeros(max(self.markers.values()) + 1, "int64")
        for token, rank in chain(ranks.items(), self.markers.items()):
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text, and where each token starts and ends in it.

        A token that holds part of a character spans the whole character.
        """
        ids = self.encoding.encode_to_numpy(text, allowed_special=set(self.markers), disallowed_special=())
        ends = np.cumsum(self.sizes[ids])
        first_bytes = np.frombuffer(text.encode(), "u1") & 0xC0 != 0x80
        begun = np.concatenate([[0], np.cumsum(first_bytes)])
        return ids, begun[ends - self.sizes[ids] + 1] - 1, begun[ends]


_encoders: dict[str, ChatEncoder] = {}


def chat_encoder(ranks_file: str) -> ChatEncoder:
    """The worker's encoder for a file of token ranks, kept from task to task."""
    if ranks_file not in _encoders:
        _encoders[ranks_file] = ChatEncoder(ranks_file)
    return _encoders[ranks_file]


def format_conversations(turns: DataFrame, ranks_file: str | None = None, learn_from: str = "assistant") -> DataFrame:
    """One training example for each conv_id of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, text, input_ids, token_starts, token_ends and
    loss_mask, which is true for the tokens of turns whose role is ``learn_from``.
    Turns are in the order of turn, then role and text where turn repeats; repeated
    rows are repeated turns. Nulls: a role or text is empty, a turn comes first, and
    rows without conv_id form one conversation. An empty table gives no rows. The
    token ranks of a byte-level tokenizer default to byte_bpe_50k.tiktoken in $TOKENIZER_DIR.

    Rows are sorted by Spark and read as a stream, so a task holds one conversation.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = "conv_id long, n_turns long, text string, input_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
    fields = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string())]
        + [(name, pa.list_(pa.int32())) for name in ("input_ids", "token_starts", "token_ends")]
        + [("loss_mask", pa.list_(pa.bool_()))]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = chat_encoder(ranks_file), []
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))) for b in batches)
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            said = [(role or "", text or "") for _, role, text in group]
            rendered, spans = render(said)
            ids, starts, ends = encoder.encode(rendered)
            mask = loss_mask(starts, ends, [(a, b) for a, b, role in spans if role == learn_from])
            out.append((conv_id, len(said), rendered, ids.astype("int32"), starts.astype("int32"), ends.astype("int32"), mask))
            if len(out) == ROWS_OUT:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(encode, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, to compare with their source.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of each
    turn), loss_chars, loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c) for c in ("conv_id", "text", "token_starts", "token_ends", "loss_mask"))):
                rendered, said = row[1].as_py(), parse(row[1].as_py())
                starts, ends, mask = (x.values.to_numpy(zero_copy_only=False) for x in row[2:])
                learnt = masked_text(rendered, starts, ends, mask)
                turns = "".join(f"{role}\n{text}\n" for role, text in said)
                out.append((row[0].as_py(), len(said), sha(turns), len(learnt), sha(learnt), len(rendered)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*out)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "text", "token_starts", "token_ends", "loss_mask").mapInArrow(digest, schema)
