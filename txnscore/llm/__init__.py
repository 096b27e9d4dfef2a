"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operation (deduplication, packing, scoring, extraction and so
on), each with a general function over a DataFrame; ``queries`` applies them to
the standard tables of a data folder.
"""
