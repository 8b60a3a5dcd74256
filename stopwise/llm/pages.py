"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is cut into text blocks at block-level tags. Each block is described by its word count and link density, those
of the blocks before and after it, and where it stands: in page furniture (menu, footer, notice, advert, comments), in
or beside the article element, in a heading. A decision tree, trained on the labelled table below when the job starts,
tells article text from the rest. The neighbours decide where markup says little: a label among links is no text, the
same words among paragraphs are; a text between a name and an answer link is a reader's comment.

Defined cases: a null or empty page, or one without article text, gives an empty text. Cut-off pages are read as far as
they go, and pages of any length and depth are read whole, in time that grows with their length. Repeated rows are judged
one by one, and other columns are ignored.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# What stands before or after a block: words and share of linked words.
NOTHING, LABEL, TEXT = [(0, 0.0)], [(3, 0.0)], [(9, 0.0), (45, 0.1)]
NAME, LINK = [(1, 1.0), (2, 1.0)], [(4, 1.0), (9, 1.0)]
ANY, BUT_NAME = NOTHING + LABEL + TEXT + NAME + LINK, NOTHING + LABEL + TEXT + LINK
SHORT, LONG, LINKED = [(1, 0.0), (3, 0.0), (5, 0.2)], [(12, 0.3), (20, 0.0), (60, 0.05)], [(1, 1.0), (5, 0.9), (12, 1.0), (20, 0.8)]
# Labelled blocks. Each line stands for blocks of some sizes in all of the given surroundings, and says whether they are in
# furniture, in the article (1), beside it (-1) or on a page without one (0), in a heading; then 1 for article text.
LABELLED = (
    # Paragraphs of an article; between a name and an answer link it is a reader's comment; links alone are adverts.
    (SHORT + LONG, BUT_NAME, ANY, 0, 1, 0, 1),
    (SHORT + LONG, NAME, BUT_NAME, 0, 1, 0, 1),
    (SHORT + LONG, NAME, NAME, 0, 1, 0, 0),
    (LINKED, ANY, ANY, 0, 1, 0, 0),
    # Headings, also those that link to their own page.
    (SHORT + LONG + LINKED, ANY, ANY, 0, 1, 1, 1),
    (SHORT + LONG + LINKED, ANY, LABEL + TEXT, 0, 0, 1, 1),
    # Pages without an article element: a few words are text among text, but labels among links.
    (LONG, BUT_NAME, ANY, 0, 0, 0, 1),
    (LONG, NAME, BUT_NAME, 0, 0, 0, 1),
    (SHORT, ANY, TEXT, 0, 0, 0, 1),
    (SHORT, TEXT, ANY, 0, 0, 0, 1),
    (SHORT, NAME + LINK, NOTHING + NAME + LINK, 0, 0, 0, 0),
    (SHORT, NOTHING, NAME + LINK, 0, 0, 0, 0),
    (LONG, NAME, NAME, 0, 0, 0, 0),
    (LINKED, ANY, ANY, 0, 0, 0, 0),
    # Text beside the article, and furniture that says what it is.
    (SHORT + LONG + LINKED, ANY, ANY, 0, -1, 0, 0),
    (SHORT + LONG + LINKED, TEXT, TEXT, 0, -1, 1, 0),
    (SHORT + LONG + LINKED, ANY, ANY, 1, 0, 0, 0),
    (SHORT + LONG + LINKED, ANY, ANY, 1, 1, 0, 0),
    (SHORT + LONG, TEXT, TEXT, 1, 1, 1, 0),
)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset(
    "nav header footer aside form menu dialog button fieldset svg math object select canvas audio video template".split()
)
ARTICLE = frozenset(("article", "main"))
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role attributes that name page furniture, unless they only say that the page has or lacks it.
NAMED = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[_-])"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|"
    r"search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget|complementary|contentinfo)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
)
# Comments, and elements whose content is no markup and not shown on the page.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|title|iframe|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.IGNORECASE | re.DOTALL
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[/!?a-zA-Z][^>]*(?:>|\Z)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Element(NamedTuple):
    name: str
    holder: int  # innermost piece of furniture around the content, 0 for none
    article: int
    heading: int


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: Element


class Page:
    """Text blocks of a page in order, and the pieces of furniture that hold them."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.around = [0]  # for each piece of furniture the one around it
        self.forms: set[int] = set()
        self.layout = {0}  # furniture by name that in truth holds the article
        self.has_article = False
        self._read(_HIDDEN.sub(" ", page))
        if not self.has_article:
            self._find_page_forms()

    def _read(self, page: str) -> None:
        top = Element("", 0, 0, 0)
        open_tags, counts = [top], Counter()
        parts: list[str] = []
        linked: list[str] = []
        in_link = False

        def close_block() -> None:
            if not parts:
                return
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                words = text.count(" ") + 1
                links = len(html.unescape("".join(linked)).split()) if linked else 0
                self.blocks.append(Block(text, words, min(1.0, links / words), open_tags[-1]))
            parts.clear()
            linked.clear()

        at = 0
        for tag in _TAG.finditer(page):
            if tag.start() > at:
                parts.append(page[at : tag.start()])
                if in_link:
                    linked.append(page[at : tag.start()] + " ")
            at = tag.end()
            name = (tag[2] or "").lower()
            if name in INLINE or not name:
                if name == "a":
                    in_link = not tag[1]
                elif name in ("br", "img"):
                    parts.append(" ")
                continue
            close_block()
            if tag[1]:
                while counts[name]:
                    closed = open_tags.pop().name
                    counts[closed] -= 1
                    if closed == name:
                        break
                continue
            if open_tags[-1].name == "p":
                counts[open_tags.pop().name] -= 1
            if name in VOID or (name in ("svg", "math") and tag[3].endswith("/")):
                continue
            open_tags.append(self._opened(name, tag[3], open_tags[-1]))
            counts[name] += 1
        if at < len(page):
            parts.append(page[at:])
        close_block()

    def _opened(self, name: str, attributes: str, parent: Element) -> Element:
        holder, article = parent.holder, parent.article
        if name in ARTICLE:
            if not self.has_article:
                # What holds the article is no furniture, whatever it is called.
                self.has_article = True
                while holder not in self.layout:
                    self.layout.add(holder)
                    holder = self.around[holder]
                holder = parent.holder
            article = 1
        elif name not in ("html", "body"):
            named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
            # The header of an article holds its title; any other header belongs to the page.
            if (name in FURNITURE and not (name == "header" and article)) or (named and NAMED.search(named)):
                self.around.append(holder)
                holder = len(self.around) - 1
                if name == "form":
                    self.forms.add(holder)
        return Element(name, holder, article, int(parent.heading or name in HEADING))

    def _find_page_forms(self) -> None:
        """Some sites wrap the whole page in a form: one that holds most words is layout."""
        words = [0] * len(self.around)
        for block in self.blocks:
            words[block.place.holder] += block.words
        total = sum(words)
        for holder in range(len(words) - 1, 0, -1):
            if holder in self.forms and 2 * words[holder] > total:
                self.layout.add(holder)
            words[self.around[holder]] += words[holder]

    def rows(self) -> list[tuple]:
        """The features of each block."""
        furniture = [0]
        for holder in range(1, len(self.around)):
            furniture.append(int(holder not in self.layout or furniture[self.around[holder]]))
        sizes = [(0, 0.0), *((b.words, b.links) for b in self.blocks), (0, 0.0)]
        return [
            (*sizes[i + 1], *sizes[i], *sizes[i + 2], furniture[b.place.holder], b.place.article or -int(self.has_article), b.place.heading)
            for i, b in enumerate(self.blocks)
        ]


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 12) -> tuple:
    """A classification tree by Gini impurity: ``(label,)`` or ``(feature, bound, low side, high side)``."""
    if depth == 0 or labels.min() == labels.max():
        return (int(2 * labels.sum() > len(labels)),)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= bound
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(bound), low)
    if best is None:
        return (int(2 * labels.sum() > len(labels)),)
    _, feature, bound, low = best
    return feature, bound, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def train_tree() -> tuple:
    rows = [
        (*block, *before, *after, *place, label)
        for blocks, befores, afters, *place, label in LABELLED
        for block, before, after in itertools.product(blocks, befores, afters)
    ]
    table = np.array(rows, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: tuple) -> str:
    """The article text of one page, one block per line."""
    read = Page(page or "")
    kept = []
    for block, row in zip(read.blocks, read.rows()):
        node = tree
        while len(node) > 1:
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node[0]:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per page: its key, address, main text and the text's length in characters."""
    tree = train_tree()
    rows = pages.select(pages[key], pages[url], pages[page].alias("_html"))
    fields = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(x, tree) for x in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[key, url, "text", "n_chars"],
                )

    return rows.mapInArrow(extract, f"`{key}` {fields[key]}, `{url}` {fields[url]}, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
