"""Extract the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree of branches. A branch whose contents
and child layouts repeat from page to page has low importance, and its text is cut
from every page; one whose contents differ is kept, whatever stands around it. What
a host with few pages cannot tell is taken from the same branch on all hosts. Markup
that names its purpose decides first: a marked article is the main text, and menus,
adverts, forms and the like are not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.scratch import new_folder

# Elements without text of their own page, and elements that continue the text around them.
FURNITURE = set("head nav header footer aside form button select script style noscript template iframe svg object dialog menu".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = ("script", "style", "textarea", "title")
MAIN = ("article", "main")
# Running text: in a marked article it stays, even if near copies of the article repeat it.
PROSE = {*MAIN, "h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre"}
# Elements that are furniture by their tag even around an article, such as a list of teasers.
ASIDE = FURNITURE - {"header", "form"}
# Parts of a class, id or role that names page furniture as a whole; "has-sidebar" only tells of some.
PURPOSES = set(
    "ad ads banner menu nav navbar navigation breadcrumb breadcrumbs header masthead footer sidebar complementary cookie cookies consent gdpr "
    "notice notices alert popup modal overlay comment comments disqus replies share sharing social related newsletter subscribe signup login search form".split()
)
PURPOSE_STARTS = ("advert", "sponsor", "promo")
PLACES = set("site page main global top bottom left right primary secondary".split())
PIECES = set("area bar box button buttons container icon icons item items link links list lists post posts section slot widget wrapper".split())
# Before a purpose these name what readers say, but also parts of the article, such as a post's header.
SPEAKERS, SPOKEN = set("post article reader readers user users visitor".split()), {"comment", "comments", "replies"}


def names_furniture(name: str) -> bool:
    """Whether a class, id or role, taken apart at hyphens and underscores, names furniture and nothing else."""
    parts = re.split("[_-]+", name.lower())
    before = PLACES | SPEAKERS if SPOKEN.intersection(parts) else PLACES
    first = next((i for i, part in enumerate(parts) if part not in before), len(parts))
    purpose = lambda part: part in PURPOSES or part.startswith(PURPOSE_STARTS)
    return first < len(parts) and purpose(parts[first]) and all(purpose(x) or x in PIECES or x in PLACES or x.isdecimal() for x in parts[first:])


_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|<(?:[!/?A-Za-z][^>]*)\Z", re.S)
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

# Pages that the branch's importance on all hosts counts for on each host.
SHARED_PAGES = 2
LOW_IMPORTANCE = 0.3
LAYOUT_WEIGHT = 0.1


class PageParser:
    """Text blocks of a page with the branch that holds them, and the layout of each branch."""

    def __init__(self, html: str):
        # Blocks by what holds them: "main", "loose", or an article "wrapped" in named or "aside" in tagged furniture.
        self.found: list[tuple[str, str, str]] = []
        self.layouts: list[tuple[str, str]] = []
        self.has_article = False
        # Of each open element: tag, branch, the kind of its blocks, children. Furniture is "named" or "tagged".
        self.open = [("", "", "loose", [])]
        self.open_tags: Counter[str] = Counter()
        self.words: list[str] = []
        at = 0
        while token := _TOKEN.search(html, at):
            self.words.append(html[at : token.start()])
            at = token.end()
            closing, tag, attributes = (token[1], token[2], token[3]) if token[2] else (token[4], token[5], token[6])
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self.end(tag)
                continue
            self.start(tag, attributes)
            if tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
                self.end(tag)
        self.words.append(html[at:])
        self.flush()
        while len(self.open) > 1:
            self.close()

    def flush(self) -> None:
        _, branch, kind, _ = self.open[-1]
        text = " ".join(unescape("".join(self.words)).split()) if self.words and kind not in ("named", "tagged") else ""
        self.words = []
        if text:
            self.found.append((kind, branch, text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        if self.open_tags["p"]:
            self.end("p")
        elif tag == self.open[-1][0] and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.close()
        names = {}
        for m in _ATTRIBUTE.finditer(attributes or ""):
            names.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
        _, parent, kind, children = self.open[-1]
        label = tag + "".join(f".{re.sub(r'[^A-Za-z]+', '', x)}" for x in names.get("class", "").split()[:1])
        children.append(label)
        self.open.append((tag, f"{parent}/{label}", self.kind_of(tag, names, kind), []))
        self.open_tags[tag] += 1

    def kind_of(self, tag: str, names: dict[str, str], around: str) -> str:
        """The kind of blocks in an element, given that of the element around it."""
        if tag in MAIN:
            # Articles inside an article's furniture are comments and teasers.
            if around in ("named", "tagged") and self.open_tags["article"]:
                return around
            kind = {"named": "wrapped", "tagged": "aside", "loose": "main"}.get(around, around)
            self.has_article |= tag == "article" and kind == "main"
            return "main" if tag == "main" else kind
        if tag in ASIDE or around == "tagged":
            return "tagged"
        if tag in FURNITURE and not (tag == "header" and around not in ("loose", "named")):
            return "named"
        named = "hidden" in names or any(names_furniture(x) for k in ("class", "id", "role") for x in names.get(k, "").split())
        return "named" if named and tag not in ("html", "body") else around

    def end(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.flush()
        if self.open_tags[tag]:
            while self.close() != tag:
                pass

    def close(self) -> str:
        tag, branch, kind, children = self.open.pop()
        self.open_tags[tag] -= 1
        if children and kind not in ("named", "tagged"):
            self.layouts.append((branch, " ".join(children)))
        return tag

    def text_blocks(self) -> list[tuple[str, str]]:
        """The blocks of the marked article if there is one, else all blocks that are not furniture.

        An article in an element named as furniture is the page's own unless another stands outside.
        """
        for kinds in (("main",) if self.has_article else (), ("main", "wrapped"), ("loose",), ("aside",)):
            if blocks := [(branch, text) for kind, branch, text in self.found if kind in kinds]:
                return blocks
        return []


def _host(url: str = "url"):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def branch_importance(pages: DataFrame) -> DataFrame:
    """host, branch and importance (0 to 1) of the branches on hosts with two or more pages.

    Importance on a host is averaged with that of the branch on all hosts, which in turn
    starts from 1, so a few pages that happen to agree do not make a template.
    Pages with the same blocks count once, so copies of an article do not make it
    look like a template. Only counts are shuffled, summed first where they arise.
    """
    import xxhash

    schema = "host string, branch string, layout boolean, value long, page long"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda x: int.from_bytes(xxhash.xxh64_digest(x), "big", signed=True)
        for batch in batches:
            rows = set()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                page = PageParser(html.as_py() or "")
                blocks = page.text_blocks()
                own = digest("\n".join(text for _, text in blocks))
                rows.add((host, "", False, 0, own))
                rows.update((host, branch, False, digest(text), own) for branch, text in blocks)
                rows.update((host, branch, True, digest(layout), own) for branch, layout in page.layouts)
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "branch", "layout", "value", "page"])

    seen = pages.select(_host().alias("host"), "html").mapInArrow(describe, schema).distinct()
    folder = new_folder(pages.sparkSession, "page-values")
    seen.groupBy("host", "branch", "layout", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    values = pages.sparkSession.read.parquet(folder)
    hosts = values.where("branch = ''").select("host", F.col("n").alias("pages")).where("pages > 1")
    rated = values.where("branch <> ''").join(hosts, "host")
    spread = F.ln("n") / F.ln("pages")
    # Of a branch: contents on one page each give 1, the same content on all pages 0; many layouts give up to 1.
    leaves = rated.groupBy("host", "branch").agg(
        F.count_if(~F.col("layout")).alias("texts"),
        F.sum(F.when(~F.col("layout"), 1 - spread).otherwise(0.0)).alias("fresh"),
        F.sum(F.when(F.col("layout"), F.col("n"))).alias("laid"),
        F.sum(F.when(F.col("layout"), F.col("n") * F.ln("n"))).alias("laid_log"),
        F.first("pages").alias("pages"),
    )
    parts = F.split("leaf", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    own = F.col("branch") == F.col("leaf")
    branches = leaves.withColumnRenamed("branch", "leaf").withColumn("branch", F.explode(above)).groupBy("host", "branch").agg(
        (F.sum("fresh") / F.sum("texts")).alias("content"),
        F.max(F.when(own & (F.col("laid") > 0), (F.ln("laid") - F.col("laid_log") / F.col("laid")) / F.ln("pages"))).alias("layout"),
        F.first("pages").alias("pages"),
    )
    own = (1 - LAYOUT_WEIGHT) * F.col("content") + LAYOUT_WEIGHT * F.coalesce("layout", "content")
    rated_folder = new_folder(pages.sparkSession, "branch-importance")
    branches.where("content is not null").select("host", "branch", "pages", own.alias("own")).write.parquet(rated_folder)
    branches = pages.sparkSession.read.parquet(rated_folder)
    shared = (F.sum(F.col("pages") * F.col("own")) + SHARED_PAGES) / (F.sum("pages") + SHARED_PAGES)
    smoothed = (F.col("pages") * F.col("own") + SHARED_PAGES * F.col("shared")) / (F.col("pages") + SHARED_PAGES)
    everywhere = branches.groupBy("branch").agg(shared.alias("shared"))
    return branches.join(everywhere, "branch").select("host", "branch", smoothed.alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by a space in page order. A null, empty or textless page
    gives an empty text; a page of which every block repeats is a copy and keeps its text.
    Pages without a host are compared with each other; repeated rows give repeated
    results, and an empty table gives none.
    """
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "branches")
    low = branch_importance(pages).where(F.col("importance") < LOW_IMPORTANCE)
    low.groupBy("host").agg(F.collect_list("branch").alias("cut")).write.parquet(folder)
    # Written first, so that Spark knows its size when it chooses how to join.
    joined = pages.select("page_id", "url", "html", _host().alias("host")).join(spark.read.parquet(folder), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, cut in zip(batch.column("html"), batch.column("cut")):
                low = set(cut.as_py() or ())
                blocks = PageParser(html.as_py() or "").text_blocks()
                kept = [text for branch, text in blocks if branch not in low or _is_prose(branch)]
                texts.append(" ".join(kept or [text for _, text in blocks]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return joined.select(F.col("page_id").cast("long"), "url", "html", "cut").mapInArrow(extract, "page_id long, url string, text string")


def _is_prose(branch: str) -> bool:
    """Whether the branch is a heading, a paragraph or the text itself of a marked article."""
    tags = [label.partition(".")[0] for label in branch.split("/")]
    return tags[-1] in PROSE and any(tag in MAIN for tag in tags)
