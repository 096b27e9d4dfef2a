"""Pack documents into few sequences without cutting them, by patterns of lengths.

Only the number of documents of each length matters for the plan, so it is made on
a histogram of at most one row per token count. Patterns of one to three lengths that
fill a sequence exactly are fitted to the histogram by non-negative least squares; the
fit, rounded down, says how often each pattern is used. The documents left over go
where they leave the least room. Spark then numbers the documents of each length, and
the plan tells every number its sequence and offset.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.scratch import new_folder

SEQUENCE_LENGTH = 1024
END_ID = 2
FIT_STEPS = 1000
# Tables of places up to this many rows are broadcast, at 16 bytes a row; longer ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
ROWS_OUT = 500
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Token ids of whole texts, as the tokenizer file gives them.

    The ranks beside the tokenizer file hold the same byte-level vocabulary for a
    faster encoder, which only fails on very long runs of white space.
    """

    def __init__(self, tokenizer_file: str):
        import base64

        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        lines = Path(tokenizer_file).with_suffix(".tiktoken").read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int) -> DataFrame:
    """The documents' token ids in pieces of at most ``longest``, the first of which takes up the remainder.

    ``task`` and ``number`` count the pieces of equal length within each task.
    """
    schema = "task int, number long, doc_id long, piece int, start long, length int, ids binary"
    names = [column.split()[0] for column in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, encoder = TaskContext.get().partitionId(), [0] * (longest + 1), text_encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_OUT):
                rows = []
                for doc_id, text in zip(*(column.slice(first, ROWS_OUT).to_pylist() for column in batch.columns)):
                    ids = np.append(encoder.encode(text or ""), np.array([end_id], "<u4"))
                    cuts = [0, *range(len(ids) % longest or longest, len(ids) + 1, longest)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        length = end - start
                        rows.append((task, seen[length], doc_id, piece, start, length, ids[start:end].tobytes()))
                        seen[length] += 1
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def full_patterns(lengths: np.ndarray, room: int) -> np.ndarray:
    """All falling triples of the given lengths, or of them and zeros at the end, that add up to ``room``."""
    usable = np.zeros(room + 1, bool)
    usable[lengths] = usable[0] = True
    found = [np.zeros((0, 3), "int64")]
    for a in lengths[lengths < room]:
        b = lengths[(lengths <= a) & (lengths <= room - a)]
        c = room - a - b
        fits = (c <= b) & usable[c]
        found.append(np.stack([np.full(fits.sum(), a), b[fits], c[fits]], axis=1))
    return np.concatenate(found)


def fit_patterns(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Repeats of each pattern, not negative, whose lengths come close to ``counts`` in least squares.

    Each step sets the one repeat that lowers the error most to its best value. So few
    patterns are used, and often, which leaves little to rounding.
    """
    repeats, missing = np.zeros(len(patterns)), counts.astype("float64")
    missing[0] = 0
    norms = sum(((patterns[:, i] == patterns[:, j]) & (patterns[:, i] > 0)).astype("float64") for i in range(3) for j in range(3))
    for _ in range(steps if len(patterns) else 0):
        slopes = missing[patterns].sum(axis=1)
        change = np.maximum(slopes / norms, -repeats)
        gain = change * (2 * slopes - change * norms)
        best = gain.argmax()
        if gain[best] < 1e-6:
            break
        repeats[best] += change[best]
        np.subtract.at(missing, patterns[best], change[best])
        missing[0] = 0
    return repeats


# A plan is a list of (number of sequences, lengths in them as (length, times) pairs).
Plan = list[tuple[int, tuple[tuple[int, int], ...]]]


def use_patterns(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> tuple[Plan, np.ndarray]:
    """Sequences of whole repeats, most frequent first and never more than there are documents; and what is left."""
    left, plan = counts.copy(), []
    for p in np.argsort(-repeats, kind="stable"):
        if repeats[p] < 1:
            break
        lengths, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        n = min(int(repeats[p]), int((left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            plan.append((n, tuple(zip(lengths.tolist(), times.tolist()))))
    return plan, left


def pack_residuals(counts: np.ndarray, room: int) -> Plan:
    """Place documents, longest first, where they leave the least room; equal sequences are handled as one group."""
    open_rooms: list[int] = []
    groups: dict[int, Plan] = {}
    full: Plan = []
    for length in range(room, 0, -1):
        count = int(counts[length])
        while count:
            at = bisect_left(open_rooms, length)
            space = open_rooms[at] if at < len(open_rooms) else room
            n, content = groups[space].pop() if at < len(open_rooms) else (count, ())
            times = min(space // length, count)
            used = min(n, count // times)
            count -= used * times
            for sequences, inside, rest in ((n - used if at < len(open_rooms) else 0, content, space), (used, (*content, (length, times)), space - times * length)):
                if not sequences:
                    continue
                if rest == 0:
                    full.append((sequences, inside))
                    continue
                if not groups.setdefault(rest, []) and rest not in open_rooms:
                    insort(open_rooms, rest)
                groups[rest].append((sequences, inside))
            if not groups.get(space, True):
                open_rooms.remove(space)
                del groups[space]
    return full + [group for same in groups.values() for group in same]


def plan_sequences(counts: np.ndarray, room: int) -> Plan:
    """Sequences for ``counts[length]`` documents of each length up to ``room``.

    Fitted patterns use up the short documents that fill the gaps of others. So only a
    part of the fit is used, the one that needs the fewest sequences together with the rest.
    """
    patterns = full_patterns(np.flatnonzero(counts), room)
    repeats = fit_patterns(patterns, counts)
    best: tuple[int, Plan] | None = None
    for tenths in range(10, 0, -1):
        plan, left = use_patterns(patterns, repeats * tenths / 10, counts)
        plan += pack_residuals(left, room)
        total = sum(n for n, _ in plan)
        if best is None or total < best[0]:
            best = total, plan
    return best[1]


def slots(plan: Plan) -> pd.DataFrame:
    """Where the documents of each length go: from the ``first``-th on, ``times`` to a sequence."""
    rows, sequence = [], 0
    for n, content in plan:
        offset = 0
        for length, times in content:
            rows.append((length, n * times, times, sequence, offset))
            offset += length * times
        sequence += n
    table = pd.DataFrame(rows, columns=["length", "documents", "times", "sequence", "offset"], dtype="int64")
    table = table.sort_values("length", kind="stable", ignore_index=True)
    return table.assign(first=table["documents"].cumsum() - table["documents"])


def pack_whole_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of documents placed in as few sequences of at most ``length`` tokens as the plan finds.

    ``docs`` has doc_id and text; other columns are ignored. A null text is empty, and
    every document ends with ``end_id``, so each gives at least one piece. Only documents
    of more than ``length`` tokens are cut: all their pieces but the first are full.
    Repeated rows are packed as often as they occur, and an empty table gives no pieces.
    The tokenizer file defaults to byte_bpe_50k.json in $TOKENIZER_DIR, with its ranks beside it.

    Returns doc_id, piece, start, length, ids (little-endian 32-bit), sequence_id and offset.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark, "pieces")
    encode_pieces(docs, tokenizer_file, end_id, length).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    # Numbers run through all pieces in the order of their length, so that one number tells a piece's place.
    places = new_folder(spark, "places")
    pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).write.parquet(places)
    per_task = spark.read.parquet(places)
    counts = np.zeros(length + 1, "int64")
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    shorter = F.array(*[F.lit(int(n)) for n in np.cumsum(counts) - counts])
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.get(shorter, F.col("length"))
    before = per_task.select("length", "task", before.cast("long").alias("before"))
    if per_task.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)

    table = spark.sparkContext.broadcast(slots(plan_sequences(counts, length)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series, size: pd.Series) -> pd.DataFrame:
        slot = table.value.iloc[np.searchsorted(table.value["first"], number, side="right") - 1].reset_index(drop=True)
        within = number.reset_index(drop=True) - slot["first"]
        return pd.DataFrame({"sequence_id": slot["sequence"] + within // slot["times"], "offset": slot["offset"] + within % slot["times"] * size.reset_index(drop=True)})

    placed = pieces.join(before, ["length", "task"]).withColumn("place", place(F.col("before") + F.col("number"), F.col("length")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "place.sequence_id", "place.offset")
