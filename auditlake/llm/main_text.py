"""The main text of web pages, without what surrounds it on every page of a site.

The pages of a host are merged into one style tree: elements with the same path of tag
names and classes are one branch.  A branch is important where its contents or its layout
differ from page to page, measured by entropy, and unimportant where pages repeat each other,
as menus, footers, notices and adverts do.  Unimportant branches are removed from each page.

A host with few pages says little about itself, so its figures are drawn towards those of all
hosts together, and these towards what the elements' names say.  Two things a tree can't see:
forms and readers' comments differ from page to page and go by their names; and what HTML marks
as the article stays, even on a site that serves one article under many addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

#: Branches that are less important than this are removed.
THRESHOLD = 0.8
#: Weight, in pages, of what is known before a host's own pages are counted.
PRIOR_PAGES = 50
#: Branches on a smaller share of a host's pages don't belong to its frame.
FRAME_SHARE = 0.01

#: Elements within a line of text; all others stand in blocks of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text to read.
SILENT = frozenset(
    "audio button canvas datalist dialog embed form head iframe input math noscript object option script select style svg "
    "template textarea title video".split()
)
ARTICLE = frozenset(["article", "main"])
#: Names of elements and classes that mostly stand beside the main text.
SIDE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs consent cookie cookies footer header menu nav navbar "
    "navigation notice popup promo related share sidebar social sponsor sponsored subscribe toolbar".split()
)
READERS = frozenset("comment comments commentlist disqus replies".split())
#: Browsers nest elements this deep; any further ones stand side by side.
MAX_DEPTH = 512
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def _hash(text: str) -> int:
    """A signed 64-bit number other than 0."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63) or 1


class Branch:
    """An element of a page: its place in the site's tree, its parent and its children."""

    __slots__ = ("children", "classes", "content", "depth", "kind", "parent", "path", "tag")

    def __init__(self, tag: str, classes: list[str], parent: Branch | None):
        self.tag, self.parent, self.children, self.content = tag, parent, [], 0
        self.classes = [name for name in classes if not any(c.isdigit() for c in name)]
        self.depth = parent.depth + 1 if parent else 0
        self.path = _hash(f"{parent.path}>{tag}.{'.'.join(self.classes)}") if parent else 0
        names = {part for name in [tag, *self.classes] for part in re.split("[-_]", name)}
        above = parent.kind if parent else "plain"
        if tag in SILENT or names & READERS or above == "silent":
            self.kind = "silent"
        elif tag in ARTICLE:
            self.kind = "article"
        elif names & SIDE and not (above == "article" and tag in ("header", "footer")):
            self.kind = "side"
        else:
            self.kind = above if above == "article" else "plain"


class Page(HTMLParser):
    """Branches of a page in order, and its blocks of text with the branch each stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.open = Branch("page", [], None)
        self.branches, self.blocks, self.line = [self.top], [], []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            self.blocks.append((self.open, text))

    def leave(self, branch: Branch) -> None:
        self.end_block()
        self.open = branch.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = (dict(attrs).get("class") or "").lower().split()
        if tag in INLINE and not READERS & set(classes):
            if tag == "br":
                self.line.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        while self.open.tag == "p" or tag in ENDED_BY.get(self.open.tag, ()):
            self.leave(self.open)
        if self.open.depth == MAX_DEPTH:
            self.leave(self.open)
        branch = Branch(tag, classes, self.open)
        self.open.children.append(branch)
        self.branches.append(branch)
        self.open = branch

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        branch = self.open
        while branch.parent and branch.tag != tag:
            branch = branch.parent
        if branch.parent:
            while self.open is not branch:
                self.leave(self.open)
            self.leave(branch)
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self.open.kind != "silent":
            self.line.append(data)


def page_branches(html: str, host: str) -> set[tuple[int, bool, str, int]]:
    """``path, side, kind, value`` of what a page adds to its site's tree.

    A path has a ``content`` value for each different text below it, a ``layout`` for each
    sequence of children, and one row of kind ``page``.  Path 0 stands for the page itself.
    The site's own name doesn't count as content.
    """
    page = Page(html)
    for branch, text in page.blocks:
        own = _hash(text.replace(host, "") if host else text)
        while branch:
            branch.content = hash((branch.content, own))
            branch = branch.parent
    found = {(0, False, "page", 0)}
    for branch in page.branches[1:]:
        if branch.kind in ("silent", "article") or not branch.content:
            continue
        path, side = branch.path, branch.kind == "side"
        layout = _hash(" ".join(f"{child.tag}.{'.'.join(child.classes)}" for child in branch.children))
        found |= {(path, side, "page", 0), (path, side, "content", branch.content), (path, side, "layout", layout)}
    return found


def page_text(html: str, removed: set[int]) -> str:
    """Blocks of text outside the ``removed`` branches, one a line."""
    page = Page(html)
    gone = {id(page.top): False}
    for branch in page.branches[1:]:
        gone[id(branch)] = gone[id(branch.parent)] or branch.kind == "silent" or (bool(removed) and branch.path in removed)
        if branch.tag in ARTICLE and branch.kind == "article":
            above = branch
            while above:
                gone[id(above)] = False
                above = above.parent
    return "\n".join(text for branch, text in page.blocks if not gone[id(branch)])


def importance(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Entropy-based importance, from 0 to 1, of each branch, and the pages that have it.

    ``counts`` has ``keys``, ``side``, ``kind``, ``value`` and the number ``n`` of pages.  The
    entropy of contents, and that of layouts, is 1 where every page has another one and 0 where
    all pages have the same.  The more diverse of both decides.
    """
    n = F.col("n")

    def entropy(kind: str) -> F.Column:
        own = F.when(F.col("kind") == kind, n)
        return F.log(F.sum(own)) - F.sum(own * F.log(n)) / F.sum(own)

    seen = counts.groupBy(*keys, "side").agg(
        F.sum(F.when(F.col("kind") == "page", n)).alias("pages"), F.greatest(entropy("content"), entropy("layout")).alias("entropy")
    )
    diverse = F.when(F.col("pages") > 1, F.least(F.col("entropy") / F.log("pages"), F.lit(1.0))).otherwise(1.0)
    return seen.select(*keys, "side", "pages", diverse.alias("importance"))


def removed_branches(pages: DataFrame) -> DataFrame:
    """``host, removed``: paths of the unimportant branches of every site that has any.

    ``pages`` has ``host, html``.  Only branches on a hundredth of a site's pages or more are
    listed, so a list holds at most a hundred times the branches of an average page.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *row) for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True) for row in page_branches(html or "", host)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema)

    schema = pa.schema([("host", pa.string()), ("path", pa.int64()), ("side", pa.bool_()), ("kind", pa.string()), ("value", pa.int64())])
    found = map_batches(pages.select("host", "html"), run, "host string, path long, side boolean, kind string, value long")
    counts = materialize(found.groupBy("host", "path", "side", "kind", "value").agg(F.count("*").alias("n")), "site-branches")
    shared = counts.groupBy("path", "side", "kind", "value").agg(F.sum("n").alias("n"))

    def drawn(own: str, pages: str, known: F.Column) -> F.Column:
        seen = F.col(pages) - 1
        return (seen * F.col(own) + PRIOR_PAGES * known) / (seen + PRIOR_PAGES)

    everywhere = importance(shared, ["path"]).select(
        "path", drawn("importance", "pages", F.when(F.col("side"), 0.0).otherwise(1.0)).alias("known")
    )
    sites = importance(counts, ["host", "path"])
    sizes = sites.where("path = 0").select("host", F.col("pages").alias("size"))
    low = drawn("importance", "pages", F.col("known")) < THRESHOLD
    return (
        sites.where("path != 0")
        .join(everywhere, "path")
        .join(sizes, "host")
        .where(low & (F.col("pages") >= FRAME_SHARE * F.col("size")))
        .groupBy("host")
        .agg(F.collect_list("path").alias("removed"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; other columns are ignored.

    ``text`` has a line for each block of the page's main text, in order, with character
    references decoded and white space joined to single spaces.  Null or empty html gives an
    empty text; pages without a host in their url count as one site; a row delivered twice
    gives two rows.  Unclosed and misplaced tags are read as browsers do, roughly.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    sites = materialize(removed_branches(rows), "site-frames")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, removed = batch.column("html").to_pylist(), batch.column("removed").to_pylist()
            texts = [page_text(page or "", set(paths or ())) for page, paths in zip(html, removed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    judged = rows.join(sites, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "removed")
    return map_batches(judged, run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its number of characters for all pages."""
    return main_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
