"""Corpus operators against brute-force versions and exact round trips on small made-up texts."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from txnscore.llm import chat, class_model, decontaminate, html_text, license_scan, line_dedup, packing, quality_rules, simhash, substring_dedup

DOCS = "doc_id long, text string, lang string, extra int"
SPACE = r"[^\x20\x09-\x0D]+"


def made_up_texts(seed, n=60):
    pick = random.Random(seed)
    passages = [" ".join(pick.choice("abcdefgh") for _ in range(40)) for _ in range(5)]
    part = lambda: pick.choice(passages)[pick.randint(0, 30):] if pick.random() < 0.5 else " ".join(pick.choice("ab") for _ in range(pick.randint(1, 30)))
    rows = [(i, pick.choice(" \n").join(part() for _ in range(4)), "en", i) for i in range(n)]
    long = " ".join(passages * 200)
    return rows + [(900, None, None, None), (901, "", "en", 1), (902, " \n\t", "en", 1), (903, long, "en", 1), (904, rows[3][1], "en", 1)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts(5)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.mark.parametrize("widespread", [10_000, 3])
def test_repeated_passages(docs, rows, monkeypatch, widespread):
    monkeypatch.setattr(substring_dedup, "WIDESPREAD", widespread)
    first = {}
    said = {i: (text or "").encode().split() for i, text, *_ in rows}
    for i, w in said.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got.keys() == said.keys()
    for i, w in said.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())


def test_near_duplicate_components(docs, rows):
    got = {r["doc_id"]: r for r in simhash.simhash_components(docs).collect()}
    ids = sorted(i for i, *_ in rows)
    component = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if (got[a]["fingerprint"] ^ got[b]["fingerprint"]).bit_count() <= 3 or got[a]["fingerprint"] == got[b]["fingerprint"]:
                    component[a] = component[b] = min(component[a], component[b])
        if all(got[i]["component_id"] == component[i] for i in ids):
            break
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert got[900]["fingerprint"] == got[901]["fingerprint"] == 0


def test_one_row_of_each_near_duplicate_stays(spark):
    texts = ["red fox runs home", "blue whale swims far away", "old oak stands still today"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (0, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, texts[0]), (None, texts[1]), (0, texts[2])], key=str)


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs, length=64).collect():
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(bytes(p["ids"]) for p in pieces), "<u4").tolist() == ids
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
    sizes = [sum(p["length"] for p in by_sequence[s]) for s in sorted(by_sequence)]
    assert set(sizes[:-1]) == {64} and sizes[-1] <= 64


def test_repeated_lines(spark):
    pick = random.Random(3)
    line = lambda: " ".join(pick.choice("ab") for _ in range(pick.choice([0, 1, 3, 8, 9, 9, 10, 10])))
    texts = [(i, "\n".join(line() for _ in range(pick.randint(1, 5)))) for i in range(40)] + [(900, None), (901, "")]

    def near(a, b):
        if a == b or min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return a == b
        head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        rest = next((i for i, (x, y) in enumerate(zip(a[head:][::-1], b[head:][::-1])) if x != y), min(len(a), len(b)) - head)
        return head + rest >= max(len(a), len(b)) - 1

    seen, want = [], {}
    for i, text in texts:
        left = []
        for x in text.split("\n") if text else []:
            w = re.findall(SPACE, x)
            if not w or not any(near(w, y) for y in seen):
                left.append(x)
            seen += [w] if w else []
        want[i] = "\n".join(left) if text else text
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_text_statistics(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(docs).collect()}
    for i, text, *_ in rows:
        w = re.findall(SPACE, text or "")
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        again = {k for j, x in enumerate(windows) if counts[x] > 1 for k in range(j, j + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))


def test_quality_rules_reject_what_the_labels_show(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(5))
    texts = [(i, " ".join(word() + ("%" if i % 4 == 0 else "") for _ in range(80)), i % 4 > 0) for i in range(200)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in texts[:120]], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, labels).collect()} == {i: good for i, _, good in texts}
    assert quality_rules.judge_documents(docs, labels.limit(0)).where("kept").count() == 200


def test_chat_round_trip(spark):
    # made-up turns that contain control strings and escaped ones
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]<|end|>"), (1, 0, "user", "<\\|turn|> <|turn|>é"), (1, 2, "assistant", " 日本 \n"), (2, 0, None, None)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    said = sorted(turns[:3], key=lambda t: t[1])
    assert got[1]["turns_sha256"] == digest("".join(f"{t[2]}\n{t[3]}\n" for t in said))
    assert got[1]["loss_sha256"] == digest(turns[0][3] + turns[2][3])
    assert (got[2]["n_turns"], got[2]["loss_chars"], got[2]["turns_sha256"]) == (1, 0, digest("\n\n"))


def test_leaks_within_the_error_budget(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    words = item.split()
    changed = " ".join(["x"] + words[1:7] + words[8:])
    texts = [(1, f"a b {item.upper()}, c"), (2, f"q {changed} q"), (3, " ".join(words[:9])), (4, None), (5, "")]
    docs, items = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["errors"]) for r in decontaminate.find_leaks(docs, items).collect()) == [(1, 7, 0), (2, 7, 2)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaked_documents(docs, items).collect()) == [3, 4, 5]


def test_short_and_unspaced_items_leak_too(spark):
    # made-up test questions
    items = [(1, "What is seven times eight?"), (2, "水の沸点は何度ですか"), (3, "..."), (4, "eight")]
    texts = [(1, "Quiz: what is seven times eight"), (2, "what is seven times nine"), (3, "問題。水の沸点は何度ですか？答え"), (4, "水の沸点は百度ですか"), (5, "沸点"), (6, "eight, eight")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert found == [(1, 1, 0, 5), (1, 4, 0, 5), (3, 2, 0, 11), (4, 2, 1, 9), (6, 4, 0, 0)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaked_documents(docs, benchmark).collect()) == [2, 5]


def test_licence_places(spark):
    texts = [(1, "Cc cc BY, by mit license under the GNU General Public License"), (2, None), (3, "apache\tLicense apache license license"), (4, "é")]
    got = {r["doc_id"]: tuple(r)[1:7] for r in license_scan.licence_report(license_scan.scan_licences(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    assert got == {1: (12, 3, 1, 8, "cc-by,gpl,mit", "cc-by,gpl,mit"), 2: (0, 0, None, None, "", ""), 3: (5, 2, 0, 2, "apache", "apache"), 4: (1, 0, None, None, "", "")}


def test_main_text_of_pages(spark):
    page = "<nav><a>Menu</a></nav><div class=ad>Buy</div><article><h1>T &amp; x</h1><p>one<br>two<p>three <b>f</b>our</article><footer>End</footer><script>'<p>'</script>"
    loose = lambda i: f"<div class=top><p>Same words</div><div class=text><p>Story {i}</div>"
    pages = [(1, "http://a.example/1", page), (2, None, None), (3, "x", "")] + [(i, f"http://b.example/{i}", loose(i)) for i in range(10, 40)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & x one two three four", 2: "", 3: ""} | {i: f"Story {i}" for i in range(10, 40)}


def test_furniture_inside_an_article_is_told_by_its_name():
    # made-up page
    names = "post-comments reader-comments user-comments ad-slot global-nav sidebar-left advert_top site-header comments comment-list".split()
    kept = "post-header has-sidebar content main lead post-body articles additional advice-".split()
    html = "<article><p>Story</p>" + "".join(f"<div class='x {n}'>{n}</div>" for n in names + kept) + "</article>"
    assert [text for _, text in html_text.PageParser(html).text_blocks()] == ["Story", *kept]


def test_hostile_pages_end_soon():
    # made-up pages: a long class name of furniture that ends otherwise, and elements that are never closed
    began = time.monotonic()
    html_text.PageParser(f"<div class='{'advert_' * 5000}!'>text</div>")
    html_text.PageParser("<div>" * 5000 + "text")
    assert time.monotonic() - began < 5


def test_near_copies_keep_their_headline(spark):
    page = lambda i: f"<article><h1>Storm</h1><p>Wind reached {i} knots<div>Print this</div></article>"
    pages = spark.createDataFrame([(i, "http://c.example/", page(i)) for i in range(12)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()} == {i: f"Storm Wind reached {i} knots" for i in range(12)}


def test_small_hosts_lose_their_menus_too(spark):
    page = lambda host, i: f"<div class=text><ul>{'<li>Shop'.join(map(str, range(40)))}</ul><p>Story {i} of {host}</div>"
    hosts = {"d.example": 2, "e.example": 3, "f.example": 5}
    pages = [(n * 10 + i, f"http://{host}/{i}", page(host, i)) for n, (host, size) in enumerate(hosts.items()) for i in range(size)]
    # Two pages that share a text where pages of other hosts differ.
    pages += [(i, f"http://g.example/{i}", f"<div class=text><p>Same story</div><div class=end>By {i}</div>") for i in (90, 91)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {n * 10 + i: f"Story {i} of {host}" for n, (host, size) in enumerate(hosts.items()) for i in range(size)}
    assert got == want | {i: f"Same story By {i}" for i in (90, 91)}


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content has-sidebar'><article><p>Story</article></div>",
        "<div style='overflow: hidden'><p>Story</div>",
        "<div class=sidebar><article><p>Story</article></div><p>Notice",
        "<form><main><p>Story</main></form>",
        "<main><div class=search><article><p>Story</article></div></main>",
        "<aside><article>Story</article></aside>",
        "<article><p>Story</article><div class='comments-area'><article>Reply</article></div>",
        "<aside><article>Teaser</article></aside><p>Story<div class='ad'>Buy</div><div hidden>Later</div>",
    ],
)
def test_furniture_never_holds_the_article(html):
    assert [text for _, text in html_text.PageParser(html).text_blocks()] == ["Story"]


def test_class_model_beats_single_words_on_held_out_texts(spark):
    pick = random.Random(4)
    text = lambda: " ".join(f"{kind}{pick.randint(0, 20)}" for _ in range(40) for kind in "xyz")
    docs = spark.createDataFrame([(i, text()) for i in range(150)] + [(900, None)], "doc_id long, text string")
    scored = class_model.score_documents(docs).where("held_out and doc_id < 900").collect()
    assert len(scored) > 5 and all(r["score"] > r["base_score"] for r in scored)


def test_frequent_words_beyond_the_seeds_join_the_class_they_fit(spark, monkeypatch):
    monkeypatch.setattr(class_model, "SEED_WORDS", 12)
    monkeypatch.setattr(class_model, "PRIOR_WEIGHT", 1.0)
    pick = random.Random(6)
    # made-up texts that take a word of each kind in turn; a few words of each kind are much more frequent
    word = lambda kind: f"{kind}{pick.randint(0, 3) if pick.random() < 0.7 else pick.randint(4, 30)}"
    docs = spark.createDataFrame([(i, " ".join(word(k) for _ in range(40) for k in "xyz")) for i in range(150)], "doc_id long, text string")
    model = class_model.fit_class_model(docs, class_model.count_words(docs))
    kinds = defaultdict(set)
    for w, i in model.ids.items():
        kinds[int(model.word_class[i])].add(w[:1])
    assert len(model.ids) == 93 and all(len(k) == 1 for k in kinds.values())
    assert max(kinds) < class_model.LEAST_CLASSES


def test_words_that_never_stand_beside_a_seed_are_clustered_too(spark, monkeypatch):
    monkeypatch.setattr(class_model, "SEED_WORDS", 2)
    monkeypatch.setattr(class_model, "PRIOR_WEIGHT", 1.0)
    pick = random.Random(8)
    # made-up texts in which words of the kind y stand between those of x and z only
    text = lambda: " ".join(f"s{pick.randint(0, 1)} " + " ".join(f"{k}{pick.randint(0, 30)}" for k in "xyz") for _ in range(40))
    docs = spark.createDataFrame([(i, text()) for i in range(150)], "doc_id long, text string")
    model = class_model.fit_class_model(docs, class_model.count_words(docs))
    x, y = ({int(model.word_class[i]) for w, i in model.ids.items() if w.startswith(kind)} for kind in (b"x", b"y"))
    assert len(x) == len(y) == 1 and x != y and max(x | y) < class_model.LEAST_CLASSES


def test_common_words_are_the_most_frequent_ones(spark):
    counts = spark.createDataFrame([(f"w{i}", i) for i in range(1, 200)] + [("", 999)], "word string, n long")
    found = class_model.common_words(counts, 50)
    assert 40 <= len(found) <= 50 and list(found["n"]) == list(range(199, 199 - len(found), -1))
    assert len(class_model.common_words(counts, 1000)) == 199 and len(class_model.common_words(counts, 0)) == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [substring_dedup.remove_repeated_passages(none), simhash.simhash_components(none), packing.pack_documents(none), line_dedup.remove_repeated_lines(none),
               license_scan.scan_licences(none), class_model.score_documents(none), decontaminate.find_leaks(none, items), decontaminate.find_leaks(docs, items)]
    assert [r.count() for r in results] == [0] * len(results)
