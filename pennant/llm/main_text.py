"""The main text of web pages, by composite text density.

Each block element has a density: its characters per tag, lowered by the share
of them that are links.  The element whose children's densities have the
largest sum is the core of the article.  What stands around the core belongs to
the article too, unless it is a list of links.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a script-like element with its content, a declaration, or a tag.  What is never closed reaches to
# the end of the page, so nothing is searched twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)", re.S | re.I)

# Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article.
ASIDE = frozenset("nav footer aside form header menu dialog button select head object".split())
# An open element on the right ends where one on the left begins.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
CLOSES |= {name: {"p"} for name in "article section div main ul ol table h1 h2 h3 h4 h5 h6 blockquote pre "
                                  "nav aside footer header form figure hr address dl".split()}
# Words in a class, id or role that mark what surrounds an article.  As a whole name they say so; as a part of a
# longer one, such as "share-price", only if the element is also a list of links or very short.
_AROUND = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
           r"sidebar|side|widget|menu|nav\w*|breadcrumbs?|footer|masthead|comments?|replies|disqus|share|social|related|"
           r"recommended|login|search)")
_NAMED_AROUND = re.compile(rf"(?:^|\s){_AROUND}(?:$|\s)", re.I)
_PARTLY_AROUND = re.compile(rf"(?:^|[\s_-]){_AROUND}(?:$|[\s_-])", re.I)
SHORT_PART = 80         # characters
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Element:
    """A block element with counts over its whole subtree; ``blocks`` is its range of text blocks."""

    name: str
    parent: "Element | None"
    first: int
    last: int = 0
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    titled: bool = False        # holds the page's title
    doubtful: bool = False      # its name hints that it surrounds an article
    children: list["Element"] = field(default_factory=list)

    def density(self, body: "Element") -> float:
        """Characters per tag, adjusted for links as compared with the whole page."""
        if not self.chars:
            return 0.0
        plain = max(self.chars - self.link_chars, 1)
        share = body.link_chars / max(body.chars, 1)
        base = math.log(self.chars * self.link_chars / plain + share * self.chars + math.e)
        ratio = self.chars / max(self.link_chars, 1) * self.tags / max(self.link_tags, 1)
        return self.chars / self.tags * math.log(ratio + 1) / max(math.log(base + 1), 0.1)

    def linked(self) -> bool:
        """Whether it is a list of links."""
        return self.link_tags > 1 and 2 * self.link_chars > self.chars

    def menus(self) -> Iterator["Element"]:
        """The element itself if it is a list of links; one that holds the title is searched for such lists."""
        waiting = [self]
        while waiting:
            element = waiting.pop()
            if element.linked():
                if element.titled:
                    waiting += element.children
                else:
                    yield element


def _parse(page: str) -> tuple[Element, list[str]]:
    """The page's tree without what surrounds articles, and its text blocks in order."""
    body = top = Element("body", None, 0)
    blocks: list[str] = []
    line: list[str] = []
    skipped: list[str] = []         # open elements inside a surrounding part
    inside: Counter[str] = Counter()    # how many elements of each name are open, skipped ones apart
    skipped_inside: Counter[str] = Counter()
    links = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(text)
            top.chars += len(text)

    def close() -> None:
        nonlocal top
        end_block()
        inside[top.name] -= 1
        parent = top.parent
        if top.doubtful and (top.linked() or top.chars < SHORT_PART):
            del blocks[top.first:]
            parent.children.pop()
            top = parent
            return
        top.last = len(blocks)
        parent.titled |= top.titled
        for count in ("chars", "tags", "link_chars", "link_tags"):
            setattr(parent, count, getattr(parent, count) + getattr(top, count))
        top = parent

    at = 0
    for tag in _MARKUP.finditer(page):
        text, at = page[at:tag.start()], tag.end()
        if text and not skipped:
            line.append(text)
            if links:
                top.link_chars += len(text)
        if not tag[3]:
            continue
        name, ends = tag[3].lower(), bool(tag[2])
        if skipped:
            if ends and skipped_inside[name]:
                closed = None
                while closed != name:
                    closed = skipped.pop()
                    skipped_inside[closed] -= 1
            elif not ends and name not in VOID and name not in INLINE and not tag[4].endswith("/"):
                if name in CLOSES and skipped[-1] in CLOSES[name] and len(skipped) > 1:
                    skipped_inside[skipped.pop()] -= 1
                skipped.append(name)
                skipped_inside[name] += 1
            if not (skipped and ends and name in ("article", "main", "body") and not skipped_inside[name]):
                continue
            skipped.clear()
            skipped_inside.clear()  # the surrounding part was never closed: it ends with its parent
        if name in INLINE:
            top.tags += not ends
            if name == "a":
                links = 0 if ends else 1
                top.link_tags += not ends
            continue
        if name in ("html", "body"):
            continue
        if name in VOID:
            top.tags += 1
            line.append(" ")
            continue
        if ends:
            if inside[name]:
                while top.name != name:
                    close()
                close()
            continue
        while top.parent and top.name in CLOSES.get(name, ()):
            close()
        end_block()
        marks = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(tag[4])) if tag[4] else ""
        # a heading's name only repeats its words
        declared = name in ("article", "main", "h1", "h2", "h3", "h4", "h5", "h6")
        if not declared and (name in ASIDE or _NAMED_AROUND.search(marks)):
            skipped.append(name)
            skipped_inside[name] += 1
            continue
        links = 0
        inside[name] += 1
        child = Element(name, top, len(blocks), titled=name == "h1",
                        doubtful=not declared and bool(_PARTLY_AROUND.search(marks)))
        top.children.append(child)
        top = child
    if not skipped:
        line.append(page[at:])
    while top.parent:
        close()
    end_block()
    body.last = len(blocks)
    return body, blocks


def main_text(page: str | None) -> str:
    """The article of one page; see ``extract_main_text``."""
    if not page:
        return ""
    body, blocks = _parse(page)
    best, most = body, sum(c.density(body) for c in body.children)
    least = body.density(body)
    open_ = [(c, least) for c in reversed(body.children)]
    while open_:
        element, threshold = open_.pop()
        density = element.density(body)
        # a part sparser than everything on its way from the body is no article
        if density < threshold and element.name not in ("article", "main"):
            continue
        total = sum(c.density(body) for c in element.children) or density
        if total > most:
            best, most = element, total
        open_ += [(c, min(threshold, density)) for c in reversed(element.children)]
    above, declared = best, None
    while above:            # an element that is declared to be the article is taken whole
        if above.name in ("article", "main"):
            declared = above
        above = above.parent
    if declared:
        return " ".join(blocks[declared.first:declared.last])
    while best.parent:
        for sibling in best.parent.children:
            for menu in sibling.menus() if sibling is not best else ():
                blocks[menu.first:menu.last] = [""] * (menu.last - menu.first)
        best = best.parent
    return " ".join(filter(None, blocks))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by one space
    in page order.  A null or empty page has an empty text.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")) \
        .mapInArrow(_texts, "page_id long, url string, text string, n_chars long")
