"""Resampling, packing of whole documents and whitening against brute-force versions on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnscore.llm import pattern_packing, resampling, whitening

DOCS = "doc_id long, text string, rank int, weight string, piece int"


def made_up_documents(seed, n):
    pick = random.Random(seed)
    vocabulary = ["Apfel", "bread", "Été", "中文", "x1", "the", "of", "proof", "sum", "a-b", "<|endoftext|>"]
    rows = [(i, " \n"[pick.random() < 0.1].join(pick.choices(vocabulary, k=pick.choice([3, 19, 20, 40, 300]))), i, "w", 1) for i in range(n)]
    return rows + [(n, None, None, None, None), (n + 1, "", 0, "", 0), (n + 2, " \t\n" * 50_000, 1, "", 0), (n + 3, "long words " * 20_000, 1, "", 0), rows[0], rows[0]]


def buckets(text, n):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % n for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


@pytest.mark.parametrize("percent, accuracy", [(10, 10_000), (37, 10), (100, 10_000), (0, 10_000)])
def test_resampling_equals_sorting_all_scores(spark, monkeypatch, percent, accuracy):
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", accuracy)
    rows, targets = made_up_documents(1, 200), ["the proof of the sum", None, "sum of proof"]
    source, target = (Counter(b for t in texts for b in buckets(t, 10_000)) for texts in ([r[1] for r in rows], targets))
    S, T = sum(source.values()), sum(target.values())
    scored = []
    for doc_id, text, *_ in rows:
        found = buckets(text, 10_000)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (S + 10_000) / ((source[b] + 1) * (T + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = defaultdict(list)
    for rank, r in enumerate(eligible[: len(eligible) * percent // 100], 1):
        ranks[r[0]].append(rank)
    expected = Counter((*r, rank) for r in set(scored) for rank in ranks[r[0]] + [None] * (scored.count(r) - len(ranks[r[0]])))

    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = resampling.resample_documents(docs, spark.createDataFrame([(t,) for t in targets], "text string"), percent=percent)
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()) == expected


def test_runs_of_words_are_features():
    n_words, found = resampling.Buckets(1000).of(b"A b, c", 3)
    assert (n_words, sorted(found)) == (3, sorted(zlib.crc32(x) % 1000 for x in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")))


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample_documents(none, none).collect() == []
    alone = resampling.resample_documents(spark.createDataFrame([(None, "one two", 1, "", 1)], DOCS), none, min_words=1, percent=100)
    assert [(r["doc_id"], r["rank"]) for r in alone.collect()] == [(None, 1)]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_documents_read_back(spark, tokenizer_file):
    rows = made_up_documents(2, 120)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in rows)
    pieces = pattern_packing.pack_whole_documents(spark.createDataFrame(rows, DOCS).repartition(6)).collect()

    places, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        places[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"]].append((p["start"], p["piece"], p["ids"]))
    for placed in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(placed)])]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
    for (doc_id, ids), times in expected.items():
        found = sorted(documents[doc_id])
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want = [(a, i, np.array(ids[a:b], "<u4").tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert found == sorted(want * times)
    # No plan needs fewer: two pieces of more than half a sequence never share one.
    least = max(-(-sum(p["length"] for p in pieces) // 1024), sum(p["length"] > 512 for p in pieces))
    assert len(places) <= least + 2
    assert pattern_packing.pack_whole_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_token_ranks_give_the_tokenizer_s_ids(tokenizer_file):
    pick, encoder = random.Random(4), pattern_packing.text_encoder(tokenizer_file)
    parts = [*"ab1. \n\t'sé中!\x1c\x85\xa0 ​\x00", "<|endoftext|>", "'ll", "  ", "\r\n", "ing"]
    for text in ["".join(pick.choices(parts, k=pick.randint(0, 15))) for _ in range(3000)] + [" " * 1_000_000 + "x"]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("room, most", [(64, 40), (64, 4), (100, 100), (7, 7)])
def test_plans_place_every_document_once(room, most):
    pick = np.random.default_rng(room + most)
    for n in (0, 1, 50, 3000):
        counts = np.bincount(pick.integers(1, most + 1, n), minlength=room + 1)
        plan = pattern_packing.plan_sequences(counts, room)
        back = np.zeros(room + 1, int)
        for times, content in plan:
            assert times > 0 and sum(length * k for length, k in content) <= room
            for length, k in content:
                back[length] += times * k
        assert (back == counts).all()


VECTORS = "vec_id long, embedding array<float>, component int, n string"


def test_whitening_equals_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    pick = np.random.default_rng(7)
    data = (pick.normal(size=(500, 12)) @ pick.normal(size=(12, 12)) * 3).astype("float32")
    data[7] *= 1000
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(data)]
    odd = [(900, None, 0, ""), (901, [1.0] * 11 + [None], 0, ""), (902, [float("nan")] * 12, 0, ""), (903, [float("inf")] * 12, 0, ""), (904, [1.0], 0, ""), (905, [], 0, "")]
    got = whitening.whiten_embeddings(spark.createDataFrame(rows + odd + rows[:1], VECTORS).repartition(3)).collect()

    x = np.floor(1024 * np.vstack([data, data[:1]]).astype("float64")).astype("int64") + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    whitened = centred @ directions[:, ::-1] / np.sqrt(variances[::-1])
    deviations = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
    assert len(got) == n * 8 and {r["n"] for r in got} == {n}
    signs = {r["component"]: np.sign(r["whitened"] / whitened[1, r["component"] - 1]) for r in got if r["vec_id"] == 1}
    for r in got:
        i, k = r["vec_id"], r["component"] - 1
        assert int(r["deviation"]) == deviations[i]
        assert r["whitened"] * signs[k + 1] == pytest.approx(whitened[i, k], abs=1e-7)
        assert r["explained"] == pytest.approx(variances[::-1][k] / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten_embeddings(spark.createDataFrame([], VECTORS)).collect() == []
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], 0, "")] * 3, VECTORS)).collect() == []
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [], 0, "")], VECTORS)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 0, "") for i in range(9)], VECTORS)
    assert {r["component"] for r in whitening.whiten_embeddings(line).collect()} == {1}
