"""Find benchmark items in documents, up to a share of changed words.

An item with a budget of k word errors is split into k + 1 pieces. A copy within
the budget holds at least one piece unchanged, so an Aho-Corasick scan for all
pieces finds every candidate place; Myers' bit-parallel algorithm then measures the
edit distance of the whole item to the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.2
# Shorter items are found only as exact copies.
MIN_CHANGED_WORDS = 8
# Items searched in one pass over the documents; this bounds what each worker holds.
BLOCK_ITEMS = 20_000

# Scripts written without spaces: Chinese, Japanese, Thai, Lao, Burmese and Khmer.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|(?!\W)[{_UNSPACED}]")


def normal_words(text: str | None) -> list[str]:
    """Letters, digits and underscores in lower case; punctuation and line breaks separate words.

    In scripts written without spaces every character is a word.
    """
    return _WORD.findall((text or "").lower())


def word_distance(item: list[str], words: list[str]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``words``, and the end of that stretch."""
    size, masks = len(item), {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    ones, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = ones, 0, size
    best, end = size, 0
    for i, word in enumerate(words):
        same = masks.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & ones, plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & ones, down << 1 & ones
        plus, minus = down | ~(diagonal | up) & ones, up & diagonal
        if score < best:
            best, end = score, i + 1
    return best, end


class ItemSearch:
    """Searches word lists for a block of items (item_id, words)."""

    def __init__(self, items: list[tuple[int, list[str]]], error_share: float):
        import ahocorasick

        self.items, pieces = items, {}
        self.budgets = [int(error_share * len(w)) if len(w) >= MIN_CHANGED_WORDS else 0 for _, w in items]
        for n, (_, words) in enumerate(items):
            cuts = [len(words) * i // (self.budgets[n] + 1) for i in range(self.budgets[n] + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """The fewest errors of each item found in the text, and the word at which that copy ends."""
        words = normal_words(text)
        joined = f" {' '.join(words)} "
        found, tried, at, seen = {}, set(), 0, 0
        for last, (length, owners) in self.automaton.iter(joined):
            first = last - length + 1
            # Pieces end in order, but a longer one may start before the last one did.
            at, seen = (at + joined.count(" ", seen, first), first) if first >= seen else (at - joined.count(" ", first, seen), first)
            for n, offset in owners:
                start = at - offset
                if (n, start) in tried:
                    continue
                tried.add((n, start))
                item_id, item = self.items[n]
                if not self.budgets[n]:
                    # The only piece is the item itself.
                    hit = 0, start + len(item)
                    found[item_id] = min(found.get(item_id, hit), hit)
                    continue
                low = max(0, start - self.budgets[n])
                errors, end = word_distance(item, words[low : max(0, start + len(item) + self.budgets[n])])
                if errors <= self.budgets[n] and (errors, low + end) < found.get(item_id, (len(item) + 1, 0)):
                    found[item_id] = errors, low + end
        return found


def item_blocks(benchmark: DataFrame, size: int = BLOCK_ITEMS) -> Iterator[list[tuple[int, list[str]]]]:
    """The items that have words, a block at a time; a repeated row is searched once."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().toLocalIterator()
    items = ((row["item_id"], words) for row in rows if (words := normal_words(row["text"])))
    while block := list(islice(items, size)):
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """doc_id, item_id, errors and last_word of each benchmark item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A copy may differ in
    ``error_share`` of the item's words, or in none if it has under 8; case and
    punctuation do not count. Of several copies in one document the closest is returned,
    the first one in a tie. Null and empty texts hold nothing, items without words are
    in no document, and without documents or items the result is empty.
    """
    schema, names = "doc_id long, item_id long, errors int, last_word long", ["doc_id", "item_id", "errors", "last_word"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def scan(block: list[tuple[int, list[str]]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = ItemSearch(shared.value, error_share)
            for batch in batches:
                hits = [
                    (doc.as_py(), item, errors, end - 1)
                    for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                    for item, (errors, end) in items.find(text.as_py()).items()
                ]
                columns = list(zip(*hits)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)

    found = [scan(block) for block in item_blocks(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""

    def without(docs: DataFrame, block: list[tuple[int, list[str]]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = ItemSearch(shared.value, error_share)
            for batch in batches:
                yield batch.filter(pa.array([not items.find(text.as_py()) for text in batch.column("text")], pa.bool_()))

        return docs.mapInArrow(clean, docs.schema)

    return reduce(without, item_blocks(benchmark), docs)
