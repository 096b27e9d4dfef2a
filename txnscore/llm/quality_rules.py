"""Quality filtering by a decision list learned from labelled documents.

Sequential covering grows one rule at a time: a conjunction of thresholds on text
statistics that singles out bad documents. A held-back third of the labels prunes
the rule and decides whether it is good enough to keep. The rules become one
ordered conditional expression, so applying them is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.words import WHITESPACE, bind, words
from txnscore.scratch import new_folder

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
THRESHOLDS = 32
MAX_RULES, MAX_CONDITIONS = 8, 4
# A rule must reject some held-back bad documents, and at most this share of good ones among what it rejects.
MIN_REJECTED, MAX_WRONG = 3, 0.02

# What rules may test: shares and means that do not depend on a document's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def repeated_words(tokens: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the array."""
    empty = F.expr("array_repeat(named_struct('h', 0L, 'p', 0), 0)")

    def windows(w: Column) -> Column:
        at = lambda i, k: F.get(w, i + k)
        window = lambda i: F.struct(F.xxhash64(at(i, 0), at(i, 1), at(i, 2)).alias("h"), i.alias("p"))
        return F.when(F.size(w) < 4, empty).otherwise(F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))), window))

    def again(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)) | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))
        return F.filter(s, same)

    places = F.transform(bind(F.sort_array(bind(tokens, windows)), again), lambda x: F.array(x["p"], x["p"] + 1, x["p"] + 2))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the counts the rules need.

    Whole texts are counted; a null text counts as empty. Every count is a long.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, WHITESPACE, "")) > 0)
    staged = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, WHITESPACE, "")),
        "n_symbols": F.length(text) - without(SYMBOLS),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
        "n_marks": F.length(text) - without("!?;:|"),
    }
    return staged.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_words", "_lines")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above its threshold, or at most the threshold."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all_of(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def _precision(bad: int, good: int) -> float:
    return (bad + 1) / (bad + good + 2)


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject bad documents, in the order in which they were learned.

    ``labelled`` holds text statistics, doc_id and quality (1 good, 0 bad; null is
    left out), and documents that fail the base checks teach nothing. The driver sees only counts for each feature, threshold and class.
    Without bad documents, or without a rule precise enough, the list is short or
    empty.
    """
    spark, folder = labelled.sparkSession, new_folder(labelled.sparkSession, "labelled")
    columns = ["n_words", "n_symbols", "n_repeat_words", "n_dup_lines", "n_lines", "word_chars", "n_capitals", "n_marks"]
    grows = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows")
    judged = labelled.where("quality in (0, 1)").where(~base_failed())
    judged.select(*columns, (F.col("quality") == 0).alias("bad"), grows).write.parquet(folder)
    rows = spark.read.parquet(folder)

    # Thresholds lie halfway between neighbouring quantiles of the bad and of the good documents.
    shares = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(F.expr(e), shares, 10_000).alias(f) for f, e in FEATURES.items()]).collect()
    values = {f: sorted({v for row in quantiles for v in row[f] or []}) for f in FEATURES}
    edges = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] or v for f, v in values.items()}
    if not any(row["bad"] for row in quantiles):
        return []
    slots = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.size(F.filter(F.array(*map(F.lit, edges[f])), lambda e: e < F.expr(x))).alias("slot")) for f, x in FEATURES.items()]
    )

    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = rows.where(~reduce(Column.__or__, map(_all_of, rules), F.lit(False)))
        rule = _grow(left.where("grows"), slots, edges)
        rule = _prune(left.where("not grows"), rule)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, slots: Column, edges: dict[str, list[float]]) -> Rule:
    """Adds the condition with the largest information gain until only bad documents are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        counts = rows.where(_all_of(rule)).select("bad", F.explode(slots).alias("s")).groupBy("s.feature", "s.slot").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        bad, good = (sum(r[k] for r in counts if r["feature"] == next(iter(FEATURES))) for k in ("bad", "good"))
        if not bad or not good:
            break
        best, found = 0.0, None
        for feature, steps in edges.items():
            own = [r for r in counts if r["feature"] == feature]
            for i, threshold in enumerate(steps):
                for above in (True, False):
                    inside = [r for r in own if (r["slot"] > i) == above]
                    p, n = sum(r["bad"] for r in inside), sum(r["good"] for r in inside)
                    gain = p * (log2(_precision(p, n)) - log2(_precision(bad, good)))
                    if gain > best:
                        best, found = gain, Condition(feature, threshold, above)
        if found is None:
            break
        rule += (found,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest start of the rule that is most precise on held-back documents; nothing if none is precise enough."""
    if not rule:
        return ()
    starts = [rule[: i + 1] for i in range(len(rule))]
    covers = [F.count_if(_all_of(s) & (F.col("bad") if bad else ~F.col("bad"))).alias(f"{bad}{i}") for i, s in enumerate(starts) for bad in (True, False)]
    counts = rows.agg(*covers).first()
    hits = [(counts[f"True{i}"], counts[f"False{i}"]) for i in range(len(starts))]
    best = max(range(len(starts)), key=lambda i: (_precision(*hits[i]), -i))
    bad, good = hits[best]
    return starts[best] if bad >= MIN_REJECTED and good <= MAX_WRONG * (bad + good) else ()


def keep_expression(rules: list[Rule]) -> Column:
    """True for documents that pass the base checks and that no rule rejects, rule by rule in order."""
    verdict = F.when(base_failed(), F.lit(False))
    for rule in rules:
        verdict = verdict.when(_all_of(rule), F.lit(False))
    return verdict.otherwise(F.lit(True))


def _written_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and text statistics as a table, so that filters on a count do not count again."""
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "statistics")
    text_statistics(docs.select("doc_id", "text")).drop("text").write.parquet(folder)
    return spark.read.parquet(folder)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the text statistics, base_failed and kept, one row per row of ``docs`` (doc_id, text).

    Rules are learned from the documents that ``labels`` (doc_id, quality) covers.
    A null or empty text has no words and is not kept. Repeated rows get the same
    verdict; an empty table gives no rows.
    """
    statistics = _written_statistics(docs)
    rules = learn_rules(statistics.join(labels.select("doc_id", "quality"), "doc_id"))
    return statistics.withColumns({"base_failed": base_failed(), "kept": keep_expression(rules)})


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the learned rules keep, with their columns unchanged."""
    statistics = _written_statistics(docs)
    keep = keep_expression(learn_rules(statistics.join(labels.select("doc_id", "quality"), "doc_id")))
    judged = text_statistics(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    return judged.where(keep).select("row.*")
