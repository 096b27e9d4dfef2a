"""Find licence phrases with a positional index of rare words.

Each licence is known by a mandatory key phrase inside a usual sentence. The
document frequencies of all licence words choose the two rarest words of each key
phrase. A document's places of these words, shifted by their positions in the
phrase, meet where the phrase may start; there the whole key phrase is verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.words import ascii_lower, bind

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence label, its mandatory phrase, and the sentence in which the phrase usually stands."""

    label: str
    key: str
    sentence: str = ""
    base: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", "under the terms of the gnu general public license as published by the free software foundation", base=True),
    Template("apache", "apache license", "licensed under the apache license version 2 0", base=True),
    Template("cc-by", "cc by", "licensed under cc by 4 0", base=True),
    Template("mit", "mit license", "released under the mit license", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("proprietary", "all rights reserved"),
)


def licence_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def rarity(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of each word that a key phrase uses."""
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(licence_words(F.col("text")), known)).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    total = docs.count()
    return {w: log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _places(w: Column, hits: Column, template: Template, idf: dict[str, float]) -> Column:
    """Structs of label, base, start and score for each place of the template's key phrase."""
    key = template.key.split()
    # The two rarest words by their positions; where a word repeats, its first position.
    rare = sorted(dict.fromkeys(key), key=lambda x: (-idf[x], key.index(x)))[:2]
    starts = [F.transform(F.filter(hits, lambda i: F.get(w, i) == x), lambda i: i - key.index(x)) for x in rare]
    whole = lambda s: (s >= 0) & (F.slice(w, F.greatest(s, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key)))
    sentence = (template.sentence or template.key).split()
    shift = next(i for i in range(len(sentence)) if sentence[i : i + len(key)] == key)

    def place(s: Column) -> Column:
        agree = [F.when((s + (i - shift) >= 0) & (F.get(w, F.greatest(s + (i - shift), F.lit(0))) == x), 1.0).otherwise(0.0) for i, x in enumerate(sentence)]
        score = reduce(Column.__add__, agree) / len(sentence)
        return F.struct(F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), s.alias("start"), score.alias("score"))

    return F.transform(F.filter(reduce(F.array_intersect, starts), whole), place)


def scan_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """doc_id, n_words and places (label, base, start, score), one row per row of ``docs`` (doc_id, text).

    ``start`` counts words from 0; ``score`` is the share of the template's sentence
    that stands around its key phrase. A null or empty text has no places. Whole
    texts are searched and every place is returned. An empty table gives no rows.
    """
    idf = rarity(docs, templates)
    anchors = {w for t in templates for w in sorted(dict.fromkeys(t.key.split()), key=lambda x: (-idf[x], t.key.split().index(x)))[:2]}

    def found(w: Column) -> Column:
        hits = F.filter(F.transform(w, lambda x, i: F.when(x.isin(*sorted(anchors)), i)), lambda i: i.isNotNull())
        places = lambda hits: F.concat(*[_places(w, hits, t, idf) for t in templates])
        none = F.expr("array_repeat(named_struct('label', '', 'base', false, 'start', 0, 'score', 0D), 0)")
        return bind(hits, lambda h: F.when(F.size(h) == 0, none).otherwise(places(h)))

    split = docs.select("doc_id", licence_words(F.col("text")).alias("words"))
    return split.select("doc_id", F.size("words").cast("long").alias("n_words"), bind(F.col("words"), found).alias("places"))


def licence_report(scanned: DataFrame) -> DataFrame:
    """Counts, first and last place of the base phrases, all labels and the best score of each document."""
    base = F.filter("places", lambda p: p["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
