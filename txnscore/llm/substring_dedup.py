"""Remove passages that an earlier document already holds, by compressed full-text search.

A passage repeats if ``WINDOW`` consecutive words also stand in a document with a
smaller id. Comparing every document with an index of every other would grow with the
square of the corpus, so windows travel by an anchor: the short word sequence in them
with the smallest hash, the same in every copy of a window. Anchors found in only one
document end there. The rest of the corpus is cut into segments of windows with a
common anchor, equal segments are merged, and all segments of an anchor meet in one
shard. Each shard builds an FM-index over a wavelet matrix of its words and streams
its segments through it: backward search yields, for every window, the places that
match it, and of these the smallest document id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.scratch import new_folder

WINDOW = 13
ANCHOR_WORDS = 5
# An anchor in more documents than this is split: each of its windows travels by its own hash.
WIDESPREAD = 10_000
# Words in one index; a shard with more builds several, one after the other.
INDEX_WORDS = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class WaveletMatrix:
    """Rank queries over a sequence of symbols, held as one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype="int64")])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end, up to a constant of the symbol."""
        at = ends
        for bit, packed, before, zeros in self.levels:
            word, inside = at >> 6, (at & 63).astype("uint64")
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at


class FullTextIndex:
    """FM-index of a word sequence for patterns of up to 16 words. Word 0 separates texts."""

    def __init__(self, text: np.ndarray):
        order = text.astype("int64")
        for step in (1, 2, 4, 8):
            after = np.concatenate([order[step:], np.zeros(step, "int64")])
            order = np.unique(order * (len(text) + 1) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(order, kind="stable")
        preceding = text[self.suffixes - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.matrix = WaveletMatrix(preceding)
        self.start = self.matrix.rank(np.arange(len(self.smaller) - 1), np.zeros(len(self.smaller) - 1, "int64"))

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the matches with one more word in front."""
        base = self.smaller[words] - self.start[words]
        return base + self.matrix.rank(words, low), base + self.matrix.rank(words, high)

    def first_owner(self, text: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
        """For the ``length`` words from each start, the smallest owner of a matching place."""
        found, live = owners[starts].copy(), np.arange(len(starts))
        last = text[starts + length - 1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for back in range(length - 2, -1, -1):
            # A window that matches only itself needs no further search.
            many = high - low > 1
            live, low, high = live[many], low[many], high[many]
            low, high = self.extend(text[starts[live] + back], low, high)
        if len(live):
            ranges, which = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), "int64")
            ends[which] = high
            edges = np.stack([ranges, ends], 1).ravel()
            smallest = np.minimum.reduceat(np.append(owners[self.suffixes], np.iinfo("int64").max), edges)[::2]
            found[live] = smallest[which]
        return found


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), "uint64", len(words))


def _rolled(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values."""
    size = len(values) - width + 1
    mixed = np.zeros(size, "uint64")
    for i in range(width):
        mixed = (mixed ^ values[i : i + size]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each window, the place of its anchor and the anchor's hash."""
    if len(hashes) < window:
        return np.zeros(0, "int64"), np.zeros(0, "int64")
    grams = _rolled(hashes, ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR_WORDS + 1)
    places = inside.argmin(1) + np.arange(len(inside))
    return places, grams[places].view("int64")


def _batch(names: list[str], types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, and the anchors it shares with other documents, in those that do and in those that are widespread."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                own = [np.unique(window_anchors(word_hashes((t.as_py() or "").encode().split()), window)[1]) for t in rows.column("text")]
                ids = rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own])))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(own))], names=["doc_id", "anchor"])

    found = docs.mapInArrow(anchors, "doc_id long, anchor long")
    shared = found.groupBy("anchor").count().where("count > 1")
    of_docs = found.join(shared, "anchor").groupBy("doc_id")
    wide = F.col("count") > WIDESPREAD
    return of_docs.agg(F.collect_list(F.when(~wide, F.col("anchor"))).alias("shared"), F.collect_list(F.when(wide, F.col("anchor"))).alias("wide"))


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """route, segment (32-bit word hashes), doc_id and start of every run of windows with a shared anchor.

    ``docs`` has doc_id, text, shared and wide.
    """
    names, types = ["route", "segment", "doc_id", "start"], [pa.int64(), pa.binary(), pa.int64(), pa.int32()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, shared, wide in zip(*(batch.column(c) for c in ("doc_id", "text", "shared", "wide"))):
                if not shared.is_valid:
                    continue
                hashes = word_hashes(text.as_py().encode().split())
                places, anchors = window_anchors(hashes, window)
                words, doc = hashes.astype("<u4"), doc_id.as_py()
                near = np.isin(anchors, shared.values.to_numpy())
                new = np.flatnonzero(np.diff(places, prepend=-1))
                for a, b in zip(new, np.append(new[1:], len(places))):
                    if near[a]:
                        out.append((int(anchors[a]), words[a : b + window - 1].tobytes(), doc, a))
                if len(wide.values):
                    whole = _rolled(hashes, window).view("int64")
                    out += [(int(whole[a]), words[a : a + window].tobytes(), doc, a) for a in np.flatnonzero(np.isin(anchors, wide.values.to_numpy()))]
                if len(out) > 20_000:
                    yield _batch(names, types, out)
                    out = []
            yield _batch(names, types, out)

    return docs.mapInArrow(cut, "route long, segment binary, doc_id long, start int")


def _search_segments(segments: DataFrame, window: int) -> DataFrame:
    """route, id and firsts of each segment (route, segment, doc_id): the smallest doc_id that holds each of its windows."""
    names, types = ["route", "id", "firsts"], [pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def search(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        texts = [np.frombuffer(segment, "<u4") for _, _, segment, _ in rows]
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes + 1)
        begins = ends - sizes - 1
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        text = np.zeros(ends[-1], "int64")
        text[inside] = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
        owners = np.repeat(np.array([row[3] for row in rows], "int64"), sizes + 1)
        windows = sizes - window + 1
        starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        firsts = FullTextIndex(text).first_owner(text, starts, owners, window)
        parts = np.split(firsts, np.cumsum(windows)[:-1])
        return _batch(names, types, [(row[0], row[1], part) for row, part in zip(rows, parts)])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("route", "id", "segment", "doc_id"))):
                if words >= INDEX_WORDS and row[0] != held[-1][0]:
                    yield search(held)
                    held, words = [], 0
                held.append(row)
                words += len(row[2]) // 4
        if held:
            yield search(held)

    kinds = segments.groupBy("route", "segment").agg(F.min("doc_id").alias("doc_id")).select("route", F.xxhash64("segment").alias("id"), "segment", "doc_id")
    return kinds.repartition("route").sortWithinPartitions("route").mapInArrow(stream, "route long, id long, firsts array<long>")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept_text of every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space. A word goes if any
    ``window`` (5 to 16) consecutive words around it also stand in a document with a smaller
    doc_id; windows are judged on the input. The kept words are joined by one space. A
    null or empty text has no words, a shorter one than a window loses none, and rows
    without doc_id are left as they are. doc_id is unique; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "anchors")
    _shared_anchors(docs, window).write.parquet(folder)
    # Left joins on both sides of the search, so that Spark deals the texts out once.
    segments = _segments(docs.join(spark.read.parquet(folder), "doc_id", "left"), window)
    firsts = _search_segments(segments, window)
    at = segments.select("route", F.xxhash64("segment").alias("id"), "doc_id", "start")
    earlier = F.filter(F.transform("firsts", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i)), lambda i: i.isNotNull())
    gone = at.join(firsts, ["route", "id"]).select("doc_id", earlier.alias("starts")).where(F.size("starts") > 0)
    gone = gone.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))

    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                out = []
                for doc_id, text, starts in zip(*(batch.column(c).slice(first, 1000) for c in ("doc_id", "text", "starts"))):
                    words, removed = (text.as_py() or "").encode().split(), 0
                    if starts.is_valid:
                        cover = np.zeros(len(words) + 1, "int64")
                        at = np.unique(starts.values.to_numpy())
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + window, -1)
                        kept = np.cumsum(cover[:-1]) == 0
                        removed = len(words) - int(kept.sum())
                        words = [words[i] for i in np.flatnonzero(kept)]
                    left = b" ".join(words)
                    out.append((doc_id.as_py(), len(words) + removed, removed, hashlib.sha256(left).hexdigest(), left.decode()))
                yield _batch(names, types, out)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return docs.join(gone, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(keep, schema)
