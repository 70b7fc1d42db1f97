"""Main text of web pages by a site style tree.

Pages of a host share their templates. Their element trees are merged into one
tree of style nodes, a node being the path of tags and class names from the
root. A node's importance has two parts:

* content: the entropy of its text over the host's pages, between 0 (the same
  everywhere) and 1 (different on every page; also on a single page);
* presentation: what the node's tag and names say it is. The article and the
  branches that hold it count 1, menus, headers, footers, sidebars, notices,
  adverts, forms and comments count -1; all other nodes count the entropy of
  their child elements over the pages.

Branches whose importance, the mean of both, lies below `LEAST` are cut from
every page of the host, and the text that is left is the main text. An article
that several pages repeat is therefore kept, and a box that every page repeats
is cut, whatever its names are. Where nothing of a page would be left, only
what its names call surroundings is cut.

Character references are decoded, white space within a block becomes one
space, and blocks follow each other in page order, joined by one space. A null
page counts as empty, and pages without a host in their url as one site.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import materialized
from docweave.operators.joins import broadcast_if_bounded

LEAST = 0.3

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^<>]*>"
    # An empty drawing has no end tag.
    r"|<svg(?=[\s/>])(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)(?=[\s/>])[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<rest>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line: they do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that the start of another one of them ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "a": {"a"}}
LISTS = frozenset("ul ol dl table article section div main nav aside header footer body".split())
# Tags, and words in class, id and role, that say what a branch is.
MAIN = frozenset("article main".split())
# Elements around the whole page: their names say how it looks.
WHOLE = frozenset("html body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_TAGS = frozenset("nav header footer aside form button select input dialog menu head".split())
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside cookie cookies consent gdpr notice notices "
    "notification popup modal overlay newsletter subscribe subscription signup login comment comments respond replies "
    "disqus share sharing social related recommended widget pagination pager toolbar complementary contentinfo search "
    "hidden".split()
)


# Words before a name that tell how the page looks, not what the branch is, as in has-sidebar.
STATES = frozenset("has with no not without is".split())


def _calls_aside(name: str) -> bool:
    """Whether a class name, id or role begins or ends with a word for surroundings."""
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
    return bool(words) and words[0] not in STATES and not ASIDE_NAMES.isdisjoint((words[0], words[-1]))


def _label(tag: str, rest: str) -> tuple[str, int]:
    """Name of a style node, and 1 for the article, -1 for what surrounds it, else 0."""
    names, aside = [], False
    if rest and "=" in rest or "hidden" in rest:
        for name, *values in NAMES.findall(rest):
            value = "".join(values).lower()
            if "hidden" in name.lower():
                names += ["hidden"] * (value != "false")
                aside |= value != "false"
            else:
                names += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(values)).lower())
                aside |= any(map(_calls_aside, "".join(values).split()))
    label = ".".join([tag, *names])
    if tag in ASIDE_TAGS or aside and tag not in HEADINGS and tag not in WHOLE:
        return label, -1
    return label, int(tag in MAIN or "main" in names and tag not in INLINE)


class Page:
    """Text pieces of a page in order, each with the branch it hangs on."""

    def __init__(self, source: str | None):
        # By branch: path, presentation, parent branch, child tags seen.
        self.branches: list[tuple[str, int, int, list[str]]] = [("", 0, -1, [])]
        self.pieces: list[tuple[int, str]] = []
        known: dict[tuple[int, str], int] = {}
        open_: list[tuple[str, int]] = [("", 0)]
        source, at = source or "", 0
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self.pieces.append((open_[-1][1], source[at : token.start()]))
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append((open_[-1][1], ""))
            if token["end"]:
                if any(tag == t for t, _ in open_):
                    while open_[-1][0] != tag:
                        open_.pop()
                    open_.pop()
                continue
            closes = CLOSES.get(tag, ())
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in closes:
                    del open_[i:]
                elif open_[i][0] in LISTS:
                    break
            parent = open_[-1][1]
            self.branches[parent][3].append(tag)
            if tag in VOID or tag in INLINE and not token["rest"]:
                if tag not in VOID:
                    open_.append((tag, parent))
                continue
            label, presentation = _label(tag, token["rest"])
            if tag in MAIN and presentation > 0:
                self._keep_around(parent)
            if (parent, label) not in known:
                known[parent, label] = len(self.branches)
                path, above, _, _ = self.branches[parent]
                # What an article or its surroundings hold is of their kind, unless it says otherwise.
                presentation = -1 if above < 0 else presentation or above
                self.branches.append((f"{path}/{label}", presentation, parent, []))
            if not token["rest"].endswith("/"):
                open_.append((tag, known[parent, label]))
        if at < len(source):
            self.pieces.append((open_[-1][1], source[at:]))

    def _keep_around(self, branch: int) -> None:
        """A branch that holds the article is no surroundings, whatever its names are; its tag counts."""
        around = []
        while branch > 0:
            path, presentation, parent, children = self.branches[branch]
            if path.rpartition("/")[2].partition(".")[0] in ASIDE_TAGS:
                return
            around.append((branch, (path, max(presentation, 0), parent, children)))
            branch = parent
        for branch, kept in around:
            self.branches[branch] = kept

    def style_nodes(self) -> Iterator[tuple[str, int, int, int]]:
        """Path, presentation, hash of the child elements and hash of the text of every branch with text."""
        texts: dict[int, list[str]] = {}
        holds_article = set()
        for branch, (_, presentation, parent, _) in enumerate(self.branches):
            while presentation > 0 and parent > 0 and parent not in holds_article:
                holds_article.add(parent)
                parent = self.branches[parent][2]
        for branch, text in self.pieces:
            if text and not text.isspace():
                while branch > 0:
                    texts.setdefault(branch, []).append(text)
                    branch = self.branches[branch][2]
        signed = lambda parts: xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)
        for branch, parts in texts.items():
            path, presentation, parent, children = self.branches[branch]
            # Below the root of the surroundings, nothing more is to be decided.
            if self.branches[parent][1] >= 0:
                yield path, 1 if branch in holds_article else presentation, signed(children), signed(parts)

    def text(self, cut: frozenset[str] | None) -> str:
        """The text outside the branches whose path is in `cut`; by names alone where `cut` is None."""
        gone = [False]
        for path, presentation, parent, _ in self.branches[1:]:
            gone.append(gone[parent] or (presentation < 0 if cut is None else path in cut))
        blocks, block = [], []
        for branch, text in [*self.pieces, (0, "")]:
            if text:
                if not gone[branch]:
                    block.append(text)
            elif block:
                blocks.append(html.unescape("".join(block)))
                block = []
        return " ".join(" ".join(blocks).split())


def unimportant(pages: DataFrame, least: float = LEAST) -> DataFrame:
    """host and path of every style node below `least`; `pages` has host and html."""

    def nodes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(host, *node) for host, source in zip(part["host"], part["html"]) for node in Page(source).style_nodes()]
            yield pd.DataFrame(rows, columns=["host", "path", "presentation", "children", "content"])

    seen = materialized(
        pages.select("host", "html")
        .mapInPandas(nodes, "host string, path string, presentation int, children long, content long")
        .groupBy("host", "path", "children", "content")
        .agg(F.count(F.lit(1)).alias("n"), F.max("presentation").alias("presentation"))
    )

    def entropy(of: str) -> DataFrame:
        """Entropy of a node's values over its pages, as a share of the most there can be."""
        values = seen.groupBy("host", "path", of).agg(F.sum("n").alias("n"), F.max("presentation").alias("presentation"))
        total = F.sum("n")
        share = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
        return values.groupBy("host", "path").agg(
            F.when(total > 1, share).otherwise(1.0).alias(of), F.max("presentation").alias("presentation")
        )

    both = entropy("content").join(entropy("children").drop("presentation"), ["host", "path"])
    presentation = F.when(F.col("presentation") == 0, F.col("children")).otherwise(F.col("presentation"))
    return both.where((F.col("content") + presentation) / 2 < least).select("host", "path")


def main_text(pages: DataFrame, least: float = LEAST, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of `pages`: page_id, url, text."""
    host = F.lower(F.regexp_extract(F.coalesce(pages[url_col], F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), pages[html_col].alias("html"), host.alias("host"))
    cut = materialized(unimportant(rows, least).groupBy(F.col("host").alias("site")).agg(F.collect_set("path").alias("cut")))
    size = cut.agg(F.sum(F.size("cut"))).first()[0] or 0
    joined = rows.join(broadcast_if_bounded(cut, size), rows["host"] == cut["site"], "left").select("page_id", "url", "html", "cut")

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({
                "page_id": part["page_id"], "url": part["url"],
                "text": [
                    page.text(frozenset(() if paths is None else paths)) or page.text(None)
                    for page, paths in zip(map(Page, part["html"]), part["cut"])
                ],
            })

    return joined.mapInPandas(extract, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")
