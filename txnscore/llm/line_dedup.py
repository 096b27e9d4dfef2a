"""Remove lines that repeat an earlier line of the corpus, up to one changed word.

Exact repeats meet on a hash of their words. For near repeats every line is written
with each single word left out; two lines that are equal after losing the word at the
same place, or of which one equals the other without a word, are one edit apart.
Writing all these variants for every line would multiply the corpus, so only lines
that share a half with another line get that far: one edit leaves a half unchanged.

Only DataFrame functions are used; texts are shuffled by document, lines as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.words import NOT_WHITESPACE, words
from txnscore.scratch import new_folder

# Shorter lines count as repeats only if they are equal.
MIN_NEAR_WORDS = 8
_LOW_BITS = (1 << 40) - 1


def _half_keys(w: Column) -> Column:
    """Hashes of the halves that one edit can leave unchanged, for partners as long and one word shorter or longer."""
    size = F.size(w)
    head = lambda n: F.xxhash64(F.lit("head"), F.slice(w, 1, n))
    tail = lambda n: F.xxhash64(F.lit("tail"), F.slice(w, -n, n))
    half = lambda n: F.floor(n / 2).cast("int")
    keys = F.array(head(half(size)), head(half(size - 1)), tail(half(size + 1)), tail(half(size)))
    return F.when(size >= MIN_NEAR_WORDS, F.array_distinct(keys))


def _variants(lines: DataFrame) -> DataFrame:
    """The columns at, place, a and b: for each place of each line, hashes of the words without the one there, and of all words.

    ``lines`` has doc_id, line and w. A hash sums those of every word with its position,
    so running sums give all variants of a line, however long, in one pass.
    """
    # The row after the last word is the place at which a line one word longer has its last word.
    placed = lines.select("doc_id", "line", F.posexplode(F.concat("w", F.array(F.lit(None).cast("string")))).alias("place", "word"))
    line = Window.partitionBy("doc_id", "line")
    upto = line.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, moved = F.xxhash64("word", "place"), F.xxhash64("word", F.col("place") - 1)
    parts = {"a": lambda h: h.bitwiseAND(F.lit(_LOW_BITS)), "b": lambda h: F.shiftrightunsigned(h, 24)}
    hashes = {f"{k}_{n}": F.when(F.col("word").isNull(), 0).otherwise(part(h)) for k, part in parts.items() for n, h in (("here", here), ("moved", moved))}
    hashed = placed.withColumns(hashes)
    sums = {f"{k}_whole": F.sum(f"{k}_here").over(line) for k in parts}
    sums |= {f"{k}_left": F.sum(f"{k}_here").over(upto) - F.col(f"{k}_here") + F.sum(f"{k}_moved").over(line) - F.sum(f"{k}_moved").over(upto) for k in parts}
    either = [F.struct(*[F.col(f"{k}_{n}").alias(k) for k in parts]) for n in ("whole", "left")]
    both = F.when(F.col("word").isNull(), F.array(either[0])).otherwise(F.array(*either))
    return hashed.withColumns(sums).select(F.struct("doc_id", "line").alias("at"), "place", F.explode(both).alias("v")).select("at", "place", "v.*")


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line number, words and a 128-bit key of every line that has words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "said"))
    # A test of the words would have Spark split each line twice.
    lines = lines.where(F.col("said").rlike(NOT_WHITESPACE)).select("doc_id", "line", words(F.col("said")).alias("w"))
    return lines.withColumns({"k1": F.xxhash64("w"), "k2": F.xxhash64(F.lit("second"), "w")})


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line number of each line that repeats an earlier one, by doc_id and then line.

    Lines are judged on the input: one that is removed still makes later ones repeats.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "lines")
    at = F.struct("doc_id", "line")
    kinds = _lines(docs).select("k1", "k2", at.alias("at"), _half_keys(F.col("w")).alias("halves"))
    kinds = kinds.groupBy("k1", "k2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.first("halves").alias("halves"))
    kinds.write.parquet(folder)
    kinds = spark.read.parquet(folder)

    # A kind of line has each of its keys once.
    shared = kinds.select(F.explode("halves").alias("half")).groupBy("half").count().where("count > 1").select("half")
    likely = kinds.select("first", F.explode("halves").alias("half")).join(shared, "half", "left_semi").select("first").distinct()
    likely = likely.groupBy("first.doc_id").agg(F.collect_list("first.line").alias("wanted"))

    # An outer join, as where the texts are cut: Spark then deals them out once for both.
    texts = docs.select("doc_id", "text").join(likely, "doc_id", "left").withColumn("line", F.explode_outer("wanted")).where("line is not null")
    variants = _variants(texts.select("doc_id", "line", words(F.get(F.split("text", "\n"), F.col("line"))).alias("w")))
    key = ["a", "b", "place"]
    groups = variants.groupBy(*key).agg(F.min("at").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = variants.join(groups.drop("n"), key).where("earliest < at").select(F.col("at").alias("first")).distinct()

    # Of each kind of line that has to go somewhere: the one place where it stays, if any.
    near = near.withColumn("near", F.lit(True))
    kept = kinds.select("k1", "k2", "first", "n").join(near, "first", "left").where("n > 1 or near")
    kept = kept.select("k1", "k2", F.when(F.col("near").isNull(), F.col("first")).alias("stays"))
    gone = _lines(docs).select("k1", "k2", "doc_id", "line").join(kept, ["k1", "k2"])
    return gone.where(F.col("stays").isNull() | (F.col("stays") != at)).select("doc_id", "line")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, repeated lines taken out of text, and n_lines and n_removed added.

    The earliest of equal or nearly equal lines stays, by doc_id and then line number;
    lines differ in white space or in nothing, or from eight words on in one word
    that is changed, added or left out. Blank lines stay. Null and empty texts are
    unchanged with no lines. doc_id is unique and not null; an empty table gives no rows.
    """
    gone = repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_list("line").alias("_gone"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x, i: ~F.array_contains("_gone", i))
    cut = docs.drop("n_lines", "n_removed").join(gone, "doc_id", "left")
    columns = [F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text") if c == "text" else F.col(f"`{c}`") for c in cut.columns if c != "_gone"]
    counts = [F.when(F.length("text") > 0, F.size(lines)).otherwise(0).cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed")]
    return cut.select(*columns, *counts)
