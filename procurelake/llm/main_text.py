"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas, less the share of
its text inside links, and passes them to the elements around it, in full to its
container and less to each element further out.  The container with the most
points is the heart of the article.  All that stands beside it, up to the
outermost article or main element around it, is kept unless it is mostly links.  Menus, headers, footers, side bars, forms, notices, adverts
and reader comments are left out by element and by class or id.

Null and empty pages give an empty text, as do pages without running text;
repeated rows are read one by one; unclosed and misplaced tags are tolerated;
very long pages are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from procurelake.sources.logs import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NO_DISPLAY = re.compile(r"display\s*:\s*none")

# Elements whose content is never part of an article.
LEFT_OUT = frozenset("""aside button canvas dialog embed fieldset footer form head header iframe input menu nav
 noscript object option script select style svg template textarea title video audio""".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe template svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
 strike strong sub sup time tt u var wbr""".split())
CONTAINERS = frozenset("article body div main section html td th center".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table body html div article section main".split())
# Words in a class, id or role that mark page furniture.
FURNITURE = """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments
 consent contentinfo cookie cookies disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter
 notice notices pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor
 sponsored subscribe subscription tags toolbar widget post-comments reader-comments user-comments""".split()
# Such words may be joined with each other, with numbers and with these, as in "site-footer" or "comment-list";
# in other compounds, as in "has-sidebar", they say something about the element's surroundings.
PLACES = "site page main global top bottom side left right primary secondary".split()
PARTS = "area bar box button buttons container form inner item items left link links list message right section slot unit wrap wrapper".split()
FURNITURE_NAME = re.compile(r"(?:(?:{0})[-_]+)*(?:{1})(?:[-_]*[0-9]+|[-_]+(?:{1})|[-_]*(?:{2}))*".format(*map("|".join, (PLACES, FURNITURE, PARTS))))

SIBLING_SHARE = 0.2   # of the best score that lets a sibling stay, however many links it has
OUTWARD = (1.0, 0.5, 0.25, 0.125)  # share of a paragraph's points by distance


def is_furniture(attributes: str) -> bool:
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if (name == "hidden" and value != "false") or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and NO_DISPLAY.search(value):
            return True
        if name in ("class", "id", "role") and any(map(FURNITURE_NAME.fullmatch, value.split())):
            return True
    return False


class Page:
    """The elements of a page in document order, and its pieces of text."""

    def __init__(self, html: str):
        self.tag, self.parent, self.last, self.out = ["html"], [-1], [0], [False]
        self.pieces: list[tuple[int, str]] = []  # (element, text); empty text breaks a block
        self.text: dict[int, list[int]] = {}  # by block element: characters, commas, characters in links
        self._read(html)

    def _open(self, tag: str, attributes: str, parent: int) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.last.append(len(self.tag) - 1)
        # An article or body is never furniture, whatever its class says.
        self.out.append(self.out[parent] or tag in LEFT_OUT or (tag not in ("body", "article", "main") and is_furniture(attributes)))
        return len(self.tag) - 1

    def _read(self, html: str) -> None:
        open_, at, end = [0], 0, len(html)

        def close(down_to: int) -> None:
            while len(open_) > down_to:
                self.last[open_.pop()] = len(self.tag) - 1

        while at < end:
            m = MARKUP.search(html, at)
            stop = m.start() if m else end
            if stop > at and not self.out[open_[-1]]:
                self.pieces.append((open_[-1], html[at:stop]))
            if not m:
                break
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag not in INLINE:
                self.pieces.append((open_[-1], ""))
            if m[1]:
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[depth]] == tag:
                        close(depth)
                        break
                    if tag in INLINE and self.tag[open_[depth]] not in INLINE:
                        break
                continue
            if tag in VOID:
                continue
            ends = ENDS.get(tag, ()) if tag in INLINE or tag in ENDS else ("p",)
            for depth in range(len(open_) - 1, 0, -1):
                if self.tag[open_[depth]] in ends:
                    close(depth)
                    if tag != "tr":
                        break
                elif self.tag[open_[depth]] in SCOPES:
                    break
            node = self._open(tag, m[3], open_[-1])
            if tag in RAW_TEXT:
                final = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = final.end() if final else end
            elif not m[3].endswith("/"):
                open_.append(node)
        close(1)
        self.last[0] = len(self.tag) - 1

    def scores(self) -> list[float]:
        """Points of each element, from the paragraphs inside it."""
        text = self.text
        for node, piece in self.pieces:
            if not piece:
                continue
            block, linked = node, False
            while self.tag[block] in INLINE:
                linked |= self.tag[block] == "a"
                block = self.parent[block]
            size = len(piece.strip())
            sums = text.setdefault(block, [0, 0, 0])
            sums[0] += size
            sums[1] += piece.count(",")
            sums[2] += size * linked
        points = [0.0] * len(self.tag)
        for block, (size, commas, in_links) in text.items():
            if not size:
                continue
            earned = (1 + commas + min(size / 100, 3)) * (1 - in_links / size)
            node = block if self.tag[block] in CONTAINERS else self.parent[block]
            for share in OUTWARD:
                if node < 0:
                    break
                points[node] += share * earned
                node = self.parent[node]
        return points

    def way_out(self, node: int) -> list[tuple[int, int]]:
        """(element, its parent) from ``node`` to the outermost article or main
        element around it, or one step if there is none."""
        steps, enough = [], 1
        while node > 0 and self.tag[node] not in ("body", "html"):
            steps.append((node, self.parent[node]))
            node = self.parent[node]
            if self.tag[node] in ("article", "main"):
                enough = len(steps)
        return steps[:enough]

    def mostly_text(self, first: int, last: int) -> bool:
        """Whether at most half of the text in these elements is in links."""
        sums = [self.text[n] for n in range(first, last + 1) if n in self.text]
        return 2 * sum(s[2] for s in sums) <= sum(s[0] for s in sums)

    def main_text(self) -> str:
        points = self.scores()
        best = max(range(len(points)), key=points.__getitem__)
        if points[best] <= 0:
            return ""
        kept = [(best, self.last[best])]
        for inner, outer in self.way_out(best):
            loose = self.mostly_text(outer, outer)
            if loose:
                kept.append((outer, outer))
            child = outer + 1
            while child <= self.last[outer]:
                last = self.last[child]
                # Inline elements are part of the text that stands directly in the outer element.
                if child != inner and not self.out[child] and (points[child] >= SIBLING_SHARE * points[best] or (
                        loose if self.tag[child] in INLINE else self.mostly_text(child, last))):
                    kept.append((child, last))
                child = last + 1
        held = bytearray(len(self.tag))
        for first, last in kept:
            held[first:last + 1] = b"\1" * (last + 1 - first)
        words: list[str] = []
        for node, piece in self.pieces:
            if held[node]:
                words.append(piece or " ")
        return " ".join(unescape("".join(words)).split())


def main_text(html: str | None) -> str:
    return Page(html).main_text() if html else ""


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The columns in ``keep``, the main ``text`` of each page and its length."""
    names = [*keep, "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names)

    kinds = dict(pages.dtypes)
    return pages.select(*keep, html).mapInArrow(
        run, ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", text string, n_chars bigint")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
