"""Main text of web pages by composite text density.

A node's density is its characters per tag, less what stands in links.  The
node whose children have the largest sum of densities holds the article; the
least density on the way from it to the body is the threshold for what else
beside that way belongs to the text.  Where no element says that it is the
article, sections beside that way whose text is mostly outside links belong to
it too, however short they are."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import read_table, text_bytes

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*>""", re.S)
#: Elements without content, and those whose content is no markup.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that run on inside a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that belong to the text whole or not at all.
_WHOLE = _INLINE | _HEADINGS | frozenset("p li ul ol dl table pre".split())
#: Elements and roles that never hold main text.
_OTHER = _RAW | frozenset("head nav header footer aside form button select option menu template svg canvas object "
                          "audio video dialog".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Words in a class or id that mark what isn't main text.
_MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disqus footer header masthead menu nav navbar navigation newsletter notice popup promo promoted related "
                   "respond share sharing sidebar social sponsor sponsored subscribe widget".split())
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Start tags that end an open element of the second group, up to the border of the third.
_CLOSES = {tag: (frozenset(ends.split()), frozenset(border.split())) for tags, ends, border in [
    ("p div ul ol dl table section article h1 h2 h3 h4 h5 h6 pre blockquote hr form main aside nav header footer figure address",
     "p", "table td th button"),
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("tr", "tr td th", "table"), ("td th", "td th", "tr table"),
    ("option", "option", "select")] for tag in tags.split()}


def _marked(tag: str, attributes: str) -> bool:
    """Whether an element's attributes say that it isn't main text."""
    if tag in ("body", "html", "article", "main"):
        return False
    for name, *values in _NAMED.findall(attributes) if attributes else ():
        value, name = "".join(values).lower(), name.lower()
        if (name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in _ROLES
                or name in ("class", "id") and not _MARKS.isdisjoint(re.split(r"[\s_-]+", value))):
            return True
    return False


class _Page:
    """A page's nodes in page order; a node's last descendant is ``ends``.

    Elements marked as something else are left out, unless the article stands in
    them: a page's frame may well have a class such as "no-sidebar"."""

    def __init__(self, html: str):
        self.tags, self.parents, self.ends, self.pieces = ["body"], [-1], [0], []
        self.open, marked = Counter(["body"]), set()
        stack, skip, at = [0], None, 0
        while at < len(html):
            found = _TAG.search(html, at)
            if skip is None and (text := html[at:found.start() if found else None]):
                self.pieces.append((stack[-1], unescape(text)))
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
            if not tag:
                continue
            if tag in _RAW and not closing:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if skip is not None:  # inside what is left out, only its own element counts
                if tag == skip[0]:
                    skip[1] += -1 if closing else 1
                    if not skip[1]:
                        skip = None
                continue
            if closing:
                self._close(stack, {tag}, frozenset())
                if tag not in _INLINE:
                    self.pieces.append((stack[-1], None))
                continue
            if tag in ("html", "body"):
                continue
            if tag in _CLOSES:
                self._close(stack, *_CLOSES[tag])
            if tag not in _INLINE:
                self.pieces.append((stack[-1], None))
            elif tag == "br":
                self.pieces.append((stack[-1], " "))
            if tag not in _EMPTY and tag in _OTHER:
                skip = [tag, 1]
                continue
            if tag not in _EMPTY and _marked(tag, attributes):
                marked.add(len(self.tags))
            self.tags.append(tag)
            self.parents.append(stack[-1])
            self.ends.append(len(self.tags) - 1)
            if tag not in _EMPTY:
                stack.append(len(self.tags) - 1)
                self.open[tag] += 1
        for node in range(len(self.tags) - 1, 0, -1):
            self.ends[self.parents[node]] = max(self.ends[self.parents[node]], self.ends[node])
        articles = [k for k, tag in enumerate(self.tags) if tag in ("article", "main")]
        self.out = [False] * len(self.tags)
        for node in range(1, len(self.tags)):
            within = bisect(articles, self.ends[node]) > bisect(articles, node) if node in marked else True
            self.out[node] = self.out[self.parents[node]] or not within
        self.pieces = [(node, None if self.out[node] else text) for node, text in self.pieces]

    def _close(self, stack: list[int], tags, border) -> None:
        if not any(self.open[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.tags[stack[depth]]
            if tag in tags:
                self.open.subtract(self.tags[k] for k in stack[depth:])
                del stack[depth:]
                return
            if tag in border:
                return

    def densities(self) -> list[float]:
        """Composite text density of every node."""
        size = len(self.tags)
        chars, linked, tags = [0] * size, [0] * size, [int(not out) for out in self.out]
        links = [int(t == "a" and not out) for t, out in zip(self.tags, self.out)]
        inside = [False] * size
        for node in range(1, size):
            inside[node] = self.tags[node] == "a" or inside[self.parents[node]]
        for node, text in self.pieces:
            n = len("".join(text.split())) if text else 0
            chars[node] += n
            linked[node] += n * inside[node]
        for node in range(size - 1, 0, -1):
            for total in (chars, linked, tags, links):
                total[self.parents[node]] += total[node]
        self.plain = [c > 2 * lc for c, lc in zip(chars, linked)]  # mostly outside links
        share = linked[0] / max(chars[0], 1)
        out = []
        for c, lc, t, lt in zip(chars, linked, tags, links):
            base = log(c / max(c - lc, 1) * lc + share * c + e)
            out.append(c / t * max(log(max(c, 1) / max(lc, 1) * t / max(lt, 1)), 0) / max(log(base), 1) if c else 0.0)
        return out

    def text(self) -> str:
        density = self.densities()
        sums = [0.0] * len(density)
        for node in range(1, len(density)):
            sums[self.parents[node]] += density[node]
        best = max(range(len(sums)), key=lambda k: (sums[k], -k)) if any(sums) else 0
        whole = best  # an element that says it is the article belongs to the text whole
        while whole and self.tags[whole] not in ("article", "main"):
            whole = self.parents[whole]
        best = whole or best
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        least = min(density[k] for k in path)
        keep = [False] * len(density)
        for k in range(best, self.ends[best] + 1):
            keep[k] = True
        above = set(path[1:])
        mixed = set()  # mostly links, yet sections of the article may stand among them
        for node in range(1, len(density)):  # what stands beside the way to the body
            parent = self.parents[node]
            if keep[node] or node in above:
                continue
            if keep[parent] or parent in above and (density[node] >= least or self.tags[node] in _HEADINGS):
                keep[node] = True
            elif not whole and (parent in above or parent in mixed):
                keep[node] = self.plain[node]
                if not keep[node] and self.tags[node] not in _WHOLE:
                    mixed.add(node)
        for node in above:
            keep[node] = True  # text of its own, outside any child
        return " ".join(" ".join("".join(" " if text is None else text for node, text in self.pieces
                                         if text is None or keep[node]).split()).split())


def main_text(html: str) -> str:
    """The main text: white space is single, blocks are joined by one space."""
    return _Page(html).text()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the column of HTML, with ``text`` and ``n_chars``.

    NULL and empty pages give the empty text, as do pages of nothing but
    menus, forms and the like.  Unclosed and stray tags are taken as browsers
    mostly do.  Pages are worked off one by one and whole; repeated rows get equal
    texts.  Columns named ``text`` or ``n_chars`` are replaced."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.decode()) for h in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["row", "text", "n_chars"])

    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    row = F.struct(*others) if others else F.struct(F.lit(1).alias("_"))
    packed = pages.select(row.alias("row"), F.col(html_col).alias("html"))
    kind = packed.schema["row"].dataType.simpleString()
    return (packed.mapInArrow(extract, f"row {kind}, text string, n_chars long")
            .select(*[F.col("row")[c].alias(c) for c in others], "text", "n_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
