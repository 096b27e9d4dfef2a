"""Score documents with a class-based bigram language model.

The probability of a word is that of its class after the class before, times that of
the word within its class. Exchange clustering moves words from class to class so that
neighbouring classes tell more about each other: the most frequent ones one by one, the
others in rounds of all at once, which tasks share by word. Words too rare to say much
about their neighbours belong to a class by their ending.

Counts come from all training documents. Workers hold only the most frequent words,
a fixed number of them; counts of the others reach the documents through a join, which
no frequent word can skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.words import ascii_lower, words
from txnscore.scratch import new_folder

# The words that are moved one by one: each is a large part of its class.
SEED_WORDS = 500
LEAST_CLASSES = 48
# Words that occur less often say too little about their neighbours.
MIN_COUNT = 3
ENDING_CLASSES = 32
EXCHANGE_ROUNDS = 10
# Rounds in which all frequent words are moved, and the one-by-one rounds after each of them.
WORD_ROUNDS, SEED_ROUNDS = 3, 2
# Words whose counts every worker holds.
COMMON_WORDS = 200_000
PRIOR_WEIGHT = 100.0
# Neighbours that a task gathers before it counts them.
GATHERED = 4_000_000
WORDS_AT_ONCE = 2000
# The end of a document counts as a token; no word is empty.
END = ""


def ending_class(word: bytes) -> int:
    """Class of a word outside the clustered ones, from its last three bytes."""
    return crc32(word[-3:]) % ENDING_CLASSES


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def exchange_clusters(bigrams: np.ndarray, free: int, classes: int = LEAST_CLASSES, rounds: int = EXCHANGE_ROUNDS,
                      start: np.ndarray | None = None) -> np.ndarray:
    """The class of each unit of a square bigram count table.

    The first ``free`` units are moved between the first ``classes`` classes; the others keep
    their class of ``start`` or, by default, have one of their own each. A round visits every
    unit once; the search ends after ``rounds`` rounds, or when a round moves nothing.
    """
    units = len(bigrams)
    of = np.concatenate([np.arange(free) % classes, classes + np.arange(units - free)]) if start is None else start.copy()
    total = max(classes, of.max() + 1)
    member = np.zeros((units, total))
    member[np.arange(units), of] = 1
    after, before = bigrams @ member, bigrams.T @ member
    table = member.T @ after
    plogp = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = False
        for unit in range(free):
            own, old = bigrams[unit, unit], of[unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            kept = plogp(table)
            rows = plogp(table[:classes] + right) - kept[:classes]
            columns = plogp(table[:, :classes] + left[:, None]) - kept[:, :classes]
            both = np.arange(classes)
            diagonal = plogp(table[both, both] + right[:classes] + left[:classes] + own) - kept[both, both]
            gain = rows.sum(1) - rows[both, both] + columns.sum(0) - columns[both, both] + diagonal
            for sums, more in ((table.sum(1), right.sum() + own), (table.sum(0), left.sum() + own)):
                gain -= plogp(sums[:classes] + more) - plogp(sums[:classes])
            new = int(np.argmax(gain))
            new = new if gain[new] > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved, of[unit] = True, new
                for counts, seen in ((after, bigrams[:, unit]), (before, bigrams[unit])):
                    counts[:, old] -= seen
                    counts[:, new] += seen
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What workers need to score texts: the common words and the class tables, as log10 values."""

    ids: dict[bytes, int]
    counts: np.ndarray
    word_class: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    ending_total: np.ndarray
    first_ending: int
    end: int

    def score(self, text: str | None) -> tuple[int, float, float, list[bytes]]:
        """Number of tokens, sum of log10(count + 1) and model score of the common ones, and the other words.

        The score lacks only log10(count + 1) of each of the other words.
        """
        said = tokens(text)
        ids = np.array([self.ids.get(w, -1) for w in said] + [self.end])
        rest = np.flatnonzero(ids < 0)
        others = [said[i] for i in rest]
        classes, emitted = self.word_class[ids], self.emission[ids]
        if others:
            endings = np.array([ending_class(w) for w in others])
            classes[rest], emitted[rest] = self.first_ending + endings, -self.ending_total[endings]
        before = np.concatenate([classes[-1:], classes[:-1]])
        common = np.log10(self.counts[ids[ids >= 0]] + 1).sum()
        return len(ids), float(common), float(self.transition[before, classes].sum() + emitted.sum()), others


def count_words(docs: DataFrame) -> DataFrame:
    """word and n over all of ``docs``; the empty word counts the documents' ends."""
    said = F.explode(F.concat(words(ascii_lower(F.col("text"))), F.array(F.lit(END))))
    return docs.select(said.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def common_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """word and n of the most frequent words, at most ``most``, by falling n.

    A histogram of the counts tells from which count on words are taken, so that only
    these reach the driver.
    """
    spoken = counts.where(F.col("word") != END).withColumn("step", F.floor(F.log2("n") * 16))
    taken, least = 0, None
    for row in spoken.groupBy("step").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        taken += row["words"]
        if taken > most:
            break
        least = row["step"]
    found = spoken.where(F.col("step") >= least if least is not None else F.lit(False)).select("word", "n").toPandas()
    return found.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def number_words(docs: DataFrame, names: list[bytes]) -> DataFrame:
    """The texts as ``ids``: places in ``names``, then one number for each ending of other words, then the end's.

    They are written once, because every round of the clustering reads them.
    """
    others, folder = len(names), new_folder(docs.sparkSession, "word-ids")
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(names)})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                lines = []
                for text in batch.column("text").slice(first, 500):
                    ids = [known[w] if w in known else others + ending_class(w) for w in tokens(text.as_py())]
                    lines.append(np.array([*ids, others + ENDING_CLASSES], "int32"))
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.list_(pa.int32()))], names=["ids"])

    docs.select("text").mapInArrow(number, "ids array<int>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def neighbours(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each two tokens that stand side by side; an end stands before every text."""
    at = np.concatenate([[end], batch.column("ids").flatten().to_numpy()])
    return at[:-1], at[1:]


def count_pairs(lines: DataFrame, unit: np.ndarray) -> np.ndarray:
    """Counts of neighbouring units, where ``unit`` has that of each id; the end's is the last one.

    Tasks and Spark sum the counts; the driver gets at most one row for each pair of units.
    """
    size, shared = int(unit[-1]) + 1, lines.sparkSession.sparkContext.broadcast(unit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, of = np.zeros(size * size, "int64"), shared.value
        for batch in batches:
            before, after = neighbours(batch, len(of) - 1)
            table += np.bincount(of[before] * size + of[after], minlength=len(table))
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(table[pairs])], names=["pair", "n"])

    summed = lines.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[summed["pair"].to_numpy("int64")] = summed["n"].to_numpy("float64")
    return table.reshape(size, size)


def add_up(cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cell once, in order, with the sum of its ``n``."""
    order = np.argsort(cells, kind="stable")
    cells, n = cells[order], n[order]
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[first], np.add.reduceat(n, first) if len(first) else n


def move_words(lines: DataFrame, of: np.ndarray, pairs: np.ndarray, first: int, last: int, classes: int) -> np.ndarray:
    """``of``, the class of each id, after all ids from ``first`` to before ``last`` were moved at once.

    Each goes to that of the first ``classes`` classes where its neighbours, before and after,
    occur most often beyond chance beside the other words there. ``pairs`` counts neighbouring
    classes. Every task moves the words whose neighbours it was dealt.
    """
    size, shared = len(pairs), lines.sparkSession.sparkContext.broadcast((of, pairs))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, now = [], shared.value[0]

        def counted() -> pa.RecordBatch:
            cells, n = np.unique(np.concatenate([*waiting, np.zeros(0, "int64")]), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(cells // (2 * size)), pa.array(cells), pa.array(n)], names=["word", "cell", "n"])

        for batch in batches:
            before, after = neighbours(batch, len(now) - 1)
            for word, beside in ((after, now[before]), (before, size + now[after])):
                moving = (word >= first) & (word < last)
                waiting.append(word[moving].astype("int64") * 2 * size + beside[moving])
            if sum(map(len, waiting)) >= GATHERED:
                yield counted()
        yield counted()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, table = shared.value
        total, leads, follows = table.sum(), table.sum(1), table.sum(0)
        # Of each class, how often every class stands before it, then after it, and how often by chance.
        beside = np.concatenate([table[:, :classes], table[:classes].T]).T
        others, own = np.concatenate([leads, follows]) / total, np.stack([follows, leads], 1)[:classes]
        tie = lambda seen, chance: np.log((seen + PRIOR_WEIGHT) / (chance + PRIOR_WEIGHT))
        ties = tie(beside, np.repeat(own, size, axis=1) * others).T
        cells, n, waiting = np.zeros(0, "int64"), np.zeros(0, "int64"), []
        for batch in batches:
            waiting.append((batch.column("cell").to_numpy(), batch.column("n").to_numpy()))
            if sum(len(c) for c, _ in waiting) >= GATHERED:
                cells, n = add_up(*map(np.concatenate, zip((cells, n), *waiting)))
                waiting.clear()
        cells, n = add_up(*map(np.concatenate, zip((cells, n), *waiting)))
        words_here, start = np.unique(cells // (2 * size), return_index=True)
        start = np.append(start, len(cells))
        for i in range(0, len(words_here), WORDS_AT_ONCE):
            some = words_here[i:i + WORDS_AT_ONCE]
            part = slice(start[i], start[i + len(some)])
            seen = np.zeros((len(some), 2 * size))
            seen[np.searchsorted(some, cells[part] // (2 * size)), cells[part] % (2 * size)] = n[part]
            fit = seen @ ties
            # A word does not count as its own company.
            member = np.flatnonzero(now[some] < classes)
            old, alone = now[some[member]], seen[member]
            left = own[old] - alone.reshape(-1, 2, size).sum(2)
            fit[member, old] = (alone * tie(np.maximum(beside[old] - alone, 0), np.repeat(left, size, axis=1) * others)).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(fit.argmax(1))], names=["word", "class"])

    counted = lines.mapInArrow(gather, "word long, cell long, n long").repartition("word").select("cell", "n")
    found = counted.mapInArrow(choose, "word long, class long").toPandas()
    moved = of.copy()
    moved[found["word"].to_numpy("int64")] = found["class"].to_numpy("int64")
    return moved


def cluster_words(lines: DataFrame, own_ending: np.ndarray, seeds: int, frequent: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each id of ``number_words``, and the counts of neighbouring classes.

    The first ``frequent`` words are moved between the first ``classes`` classes, the first
    ``seeds`` of them one by one. Others have the class of their ending.
    """
    endings = np.concatenate([own_ending, np.arange(ENDING_CLASSES + 1)])
    size = classes + ENDING_CLASSES + 1
    unit = np.where(np.arange(len(endings)) < seeds, np.arange(len(endings)), seeds + endings)
    bigrams = count_pairs(lines, unit)
    unit_class = exchange_clusters(bigrams, seeds, classes)
    of = unit_class[unit]
    for left in range(WORD_ROUNDS if frequent > seeds else 0, -1, -1):
        member = np.eye(size)[unit_class]
        pairs = member.T @ bigrams @ member
        if not left:
            break
        of = move_words(lines, of, pairs, seeds, frequent, classes)
        # The seeds are moved again, beside what else their classes hold now.
        unit = np.where(np.arange(len(of)) < seeds, np.arange(len(of)), seeds + of)
        bigrams = count_pairs(lines, unit)
        unit_class = exchange_clusters(bigrams, seeds, classes, SEED_ROUNDS, np.concatenate([of[:seeds], np.arange(size)]))
        of = unit_class[unit]
    return of, pairs


def fit_class_model(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """The model of ``docs``, whose word counts are ``counts`` (word, n)."""
    common = common_words(counts, COMMON_WORDS)
    names, n = [w.encode() for w in common["word"]], common["n"].to_numpy("float64")
    frequent = int((n >= MIN_COUNT).sum())
    classes, seeds = max(LEAST_CLASSES, round(2 * frequent ** (1 / 3))), min(SEED_WORDS, len(names))
    size = classes + ENDING_CLASSES + 1
    own_ending = np.array([ending_class(w) for w in names], "int64")
    of, pairs = cluster_words(number_words(docs, names), own_ending, seeds, frequent, classes)
    word_class = of[:len(names)]
    learned = word_class < classes

    # Of each ending, all its tokens plus one for every word and for an unknown one.
    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([ending_class(w.encode()) for w in batch.column("word").to_pylist()], "int64")
            weight = np.bincount(found, np.array(batch.column("n").to_pylist()) + 1.0, ENDING_CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDING_CLASSES)), pa.array(weight)], names=["ending", "n"])

    weights = counts.where(F.col("word") != END).mapInArrow(endings, "ending long, n double").groupBy("ending").agg(F.sum("n")).collect()
    ending_total = np.ones(ENDING_CLASSES)
    for ending, total in weights:
        ending_total[ending] += total
    ending_total -= np.bincount(own_ending[learned], n[learned] + 1, ENDING_CLASSES)

    share = (pairs.sum(0) + 1) / (pairs.sum() + size)
    transition = np.log10((pairs + PRIOR_WEIGHT * share) / (pairs.sum(1, keepdims=True) + PRIOR_WEIGHT))
    class_total = np.bincount(word_class[learned], n[learned], size)
    emission = np.log10((n + 1) / ending_total[own_ending])
    emission[learned] = np.log10(n[learned] / class_total[word_class[learned]])
    ends = counts.where(F.col("word") == END).collect()
    return ClassModel(
        ids={w: i for i, w in enumerate(names)},
        counts=np.append(n, ends[0]["n"] if ends else 0),
        word_class=np.append(word_class, size - 1),
        emission=np.append(emission, 0.0),
        transition=transition,
        ending_total=np.log10(ending_total),
        first_ending=classes,
        end=len(names),
    )


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, chosen by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under models of the documents that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (words alone, with add-one smoothing) and score (the class
    model), both log10 probabilities of the whole text and its end. A null or empty text
    is only its end. Rows without doc_id are not used for training. Without training
    documents every token is unknown; an empty table gives no rows.
    """
    spark = docs.sparkSession
    train = docs.where(~held_out(F.col("doc_id")))
    counts_folder, scored_folder = new_folder(spark, "word-counts"), new_folder(spark, "scored")
    count_words(train).write.parquet(counts_folder)
    counts = spark.read.parquet(counts_folder)
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    shared = spark.sparkContext.broadcast(fit_class_model(train, counts))

    names = ["doc_id", "n_tokens", "common", "partial", "others"]
    types = [pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                scored = zip(*(model.score(text.as_py()) for text in rows.column("text")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c, t) for c, t in zip(scored, types))], names=names)

    schema = "doc_id long, n_tokens long, common double, partial double, others array<binary>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(scored_folder)
    scored = spark.read.parquet(scored_folder)

    others = scored.select("row", F.explode(F.col("others").cast("array<string>")).alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    found = others.join(counts, "word").groupBy("row").agg(F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare"))
    seen, rare = F.coalesce("seen", F.lit(0)), F.coalesce("rare", F.lit(0.0))
    known = F.col("n_tokens") - F.size("others") + seen - F.lit(0 if size["tokens"] else 1)
    return scored.join(found, "row", "left").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("common") + rare - F.col("n_tokens") * float(np.log10(size["tokens"] + size["words"] + 1))).alias("base_score"),
        (F.col("partial") + rare).alias("score"),
    )
