"""Extract the main text of web pages with a style tree of each site.

The element trees of a host's pages are merged: elements at the same place with
the same tag and class are one branch of the site's tree.  A branch whose
texts and layout recur from page to page is part of the site's frame; one whose
texts and layout vary holds content.  Branches of low importance are removed
from each page, and so are elements whose tag or class says what they are.
A class never removes the page's article.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import map_texts
from shipment_audit.plans.storage import materialize

#: Elements whose content is never text of the page.
RAW = "script style noscript template iframe object svg math textarea select canvas audio video title head".split()
#: Elements around a page's main text.
FRAME = "nav footer aside menu dialog button".split()
#: Classes, ids and roles of parts around the main text; `has-sidebar` or `category-social` is none.
FRAME_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs"
    " footer sidebar complementary contentinfo cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup"
    " share sharing social related recommended comment comments reply replies disqus pagination pager toolbar widget search login".split()
)
#: Compound names of such parts, which count as a whole.
FRAME_NAMES |= set(
    "ad-container ad-slot breadcrumb-nav comment-body comment-content comment-form comment-list comment-section comments-area comments-list"
    " comments-section cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation newsletter-signup related-articles"
    " related-posts share-buttons site-footer site-header site-nav site-navigation social-links social-share".split()
)
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second begins.
CLOSED_BY = {
    "p": BLOCKS - {"body", "html"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option"},
}

TAGS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Element:
    """An open element: its branch of the site's tree, and whether it belongs to the frame or the article.

    `frame` follows from tags; `named` says that the element's own names count it to the frame, or that it is a form.
    """

    __slots__ = ("tag", "branch", "frame", "named", "marked", "article", "children")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMES.finditer(attributes)} if attributes else {}
        names = {w for value in named.values() for w in value.split()}
        inside = parent is not None and parent.article
        self.tag, self.children = tag, []
        # A slash only parts the levels of a branch.
        self.branch = f"{parent.branch if parent else ''}/{tag}" + (f".{named['class'].replace('/', '|')}" if named.get("class") else "")
        self.frame = tag in FRAME or not inside and tag == "header" or parent is not None and parent.frame
        self.marked = tag in ("article", "main") or named.get("role") == "main" or named.get("itemprop") == "articlebody"
        self.named = not self.marked and tag not in ("html", "body") and (tag == "form" or bool(names & FRAME_NAMES) or not inside and "header" in names)
        self.article = inside or not self.frame and self.marked


def spare_article(blocks: list[dict]) -> None:
    """Let no name or form remove the page's article: elements around it are no longer `named`.

    The article is the longest marked one, if it is longer than all text outside
    named elements.  Without marks, a form that holds more text than there is
    outside is taken for one around the whole page, and a page without text
    outside loses its largest named elements until it has some.
    """
    sizes, around = Counter(), {}
    for block in blocks:
        for i, element in enumerate(block["inside"]):
            if element.marked:
                sizes[element] += len(block["text"])
                around[element] = block["inside"][:i]
    # <main> may hold more than the article, so it only counts without one.
    longest = max(sizes, key=lambda e: (e.tag != "main", sizes[e]), default=None)
    while True:
        outside, held = 0, Counter()
        for block in blocks:
            named = [e for e in block["inside"] if e.named]
            if not named:
                outside += len(block["text"])
            elif len(named) == 1 or not longest:
                held[named[0]] += len(block["text"])
        if longest and sizes[longest] > outside and any(e.named for e in around[longest]):
            for element in around[longest]:
                element.named = False
            continue
        wraps = [e for e in held if not longest and (e.tag == "form" and held[e] > outside or not outside)]
        if not wraps:
            return
        max(wraps, key=held.__getitem__).named = False


def article_only(blocks: list[dict]) -> list[dict]:
    """The blocks inside marked articles, unless some element outside them holds more text than they do."""
    marked = [b for b in blocks if b["article"]]
    outside = Counter()
    for block in blocks:
        if not block["article"]:
            outside[next((e for e in reversed(block["inside"]) if e.tag in ("div", "section", "td", "body")), None)] += len(block["text"])
    return marked if sum(len(b["text"]) for b in marked) >= max(outside.values(), default=0) else blocks


def read_page(page: str | None) -> tuple[list[dict], list[dict]]:
    """A page's blocks of text outside the frame, and the layouts of its branches.

    A block has its text, the branches around it, from the outermost, and
    `fixed`: whether it is a paragraph, heading or the like that hangs directly
    in the article.  If the page marks its article, only blocks inside it count.
    """
    page, end = page or "", 0
    open_, blocks, layouts, pieces = [Element("", "", None)], [], [], []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text and not open_[-1].frame:
            around = [e for e in open_[1:] if e.tag in BLOCKS]
            article = [i for i, e in enumerate(around) if e.article]
            plain = bool(article) and not any(e.tag in ("div", "section", "ul", "ol", "table") for e in around[article[0] + 1 :])
            blocks.append({"text": text, "branches": list(dict.fromkeys(e.branch for e in around)), "fixed": plain, "article": bool(article), "inside": open_[1:]})

    def close(depth: int) -> None:
        while len(open_) > depth:
            element = open_.pop()
            if element.tag in BLOCKS and not element.frame:
                layouts.append({"branch": element.branch, "layout": " ".join(element.children)})

    while found := TAGS.search(page, end):
        pieces.append(page[end : found.start()])
        end = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not found[1]:
            closing = re.compile(rf"</{tag}\b[^>]*>" if tag != "head" else r"</head\b[^>]*>|(?=<body\b)", re.IGNORECASE).search(page, end)
            end = closing.end() if closing else len(page)
            pieces.append(" ")
            continue
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if found[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), None)
            if depth:
                close(depth)
        elif tag not in VOID:
            if tag in BLOCKS:
                depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag in BLOCKS), 0)
                while depth and tag in CLOSED_BY.get(open_[depth].tag, ()):
                    close(depth)
                    depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag in BLOCKS), 0)
                open_[-1].children.append(tag)
            open_.append(Element(tag, found[3], open_[-1]))
    pieces.append(page[end:])
    close_block()
    close(1)
    if any(e.named for b in blocks for e in b["inside"]):
        spare_article(blocks)
        blocks = [b for b in blocks if not any(e.named for e in b["inside"])]
    return article_only(blocks), layouts


BLOCK_TYPE = pa.list_(pa.struct([("text", pa.string()), ("branches", pa.list_(pa.string())), ("fixed", pa.bool_())]))
FEATURE_TYPE = pa.list_(pa.struct([("branch", pa.string()), ("kind", pa.string()), ("feature", pa.int64())]))


def _parse(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [read_page(p) for p in batch.column("html").to_pylist()]
    features = []
    for blocks, layouts in found:
        own = {(b, "text", xxhash.xxh3_64_intdigest(block["text"]) >> 1) for block in blocks if not block["fixed"] for b in block["branches"]}
        judged = {b for b, _, _ in own}
        own |= {(x["branch"], "layout", xxhash.xxh3_64_intdigest(x["layout"]) >> 1) for x in layouts if x["branch"] in judged}
        features.append([dict(zip(("branch", "kind", "feature"), f)) for f in own])
    texts = [[{k: b[k] for k in ("text", "branches", "fixed")} for b in blocks] for blocks, _ in found]
    digests = [xxhash.xxh3_128_digest("\n".join(b["text"] for b in blocks)) for blocks, _ in found]
    columns = [batch.column("page"), pa.array(texts, BLOCK_TYPE), pa.array(features, FEATURE_TYPE), pa.array(digests, pa.binary())]
    return pa.record_batch(columns, ["page", "blocks", "features", "digest"])


def host_of(url: Column) -> Column:
    """The host of a URL in small letters, without port and leading www; null without one."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def low_branches(pages: DataFrame, least: float = 0.3) -> DataFrame:
    """Branches (host, branch) of each site's tree that are below `least` in importance, as is all below them.

    With m pages of a branch, a text found on k of them has entropy log_m k;
    one minus the mean of a branch's texts is the importance of its content.
    The entropy of its layouts is the importance of its presentation, which
    counts for more the more layouts there are.  Branches on fewer than 5
    pages are not judged.  Pages of a host with the same texts count as one, as
    an article under several URLs is not part of the frame.
    """
    different = pages.select("host", "digest", "features").dropDuplicates(["host", "digest"])
    rows = different.select("host", F.explode("features").alias("f")).select("host", "f.*")
    spread = rows.groupBy("host", "branch", "kind", "feature").agg(F.count("*").alias("k"))
    layout, text = F.col("kind") == "layout", F.col("kind") == "text"
    sites = spread.groupBy("host", "branch").agg(
        F.sum(F.when(layout, F.col("k"))).alias("m"),
        F.count_if(layout).alias("layouts"),
        F.sum(F.when(layout, F.col("k") * F.log("k"))).alias("k_log_k"),
        F.avg(F.when(text, F.log("k"))).alias("log_k"),
    )
    shape = F.log("m") - F.col("k_log_k") / F.col("m")
    kept = F.pow(F.lit(0.9), F.col("layouts"))
    importance = (kept * (F.log("m") - F.least("log_k", F.log("m"))) + (1 - kept) * shape) / F.log("m")
    judged = sites.select("host", "branch", ((F.col("m") >= 5) & (importance < least)).alias("low"))
    # What is important, or on too few pages to tell, keeps the branches that it grows from.
    levels = F.split("branch", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.array_join(F.slice(levels, 1, n), "/"))
    kept = judged.where(~F.coalesce("low", F.lit(False))).select("host", F.explode(above).alias("branch")).distinct()
    return judged.where("low").select("host", "branch").join(kept, ["host", "branch"], "left_anti")


def extract_main_text(pages: DataFrame, page: str = "page_id") -> DataFrame:
    """The main text of every page: its key, url, and `text` with one line for each block.

    One row for each input row.  A null page or one without content has an
    empty text.  Pages without a host are only judged by their own elements.
    Paragraphs that hang directly in an element marked as the article always
    stay, even if many pages of a host carry the same article.
    """
    kind = pages.schema[page].dataType.simpleString()
    named = pages.select(F.struct(F.col(page).alias("id"), "url").alias("page"), "html")
    blocks = "array<struct<text: string, branches: array<string>, fixed: boolean>>"
    features = "array<struct<branch: string, kind: string, feature: bigint>>"
    parsed = map_texts(named, _parse, f"page struct<id: {kind}, url: string>, blocks {blocks}, features {features}, digest binary", "html")
    parsed = materialize(parsed.withColumn("host", host_of(F.col("page.url"))), "parsed-pages")
    low = low_branches(parsed.where("host is not null")).groupBy("host").agg(F.collect_set("branch").alias("low"))
    judged = parsed.drop("features", "digest").join(materialize(low, "site-frames"), "host", "left")
    stays = F.filter("blocks", lambda b: b.fixed | ~F.coalesce(F.arrays_overlap(b.branches, F.col("low")), F.lit(False)))
    return judged.select(F.col("page.id").alias(page), "page.url", F.array_join(F.transform(stays, lambda b: b.text), "\n").alias("text"))
