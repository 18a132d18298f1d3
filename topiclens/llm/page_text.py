"""The main text of web pages, by scoring the element tree.

Every paragraph gives points for its length and commas to the elements around
it, fewer the further out they are and the more of its text is links. The
element with most points holds the article; siblings that read like text belong
to it too. Names such as "sidebar" or "comments" make the text below an element
count for less, as they also stand on elements around whole articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
# Attributes up to the end of a tag. A ">" inside quotation marks belongs to the tag,
# unless the mark is never closed or the tag would be longer than this.
_ATTRIBUTES = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""")
_LONGEST_TAG = 4096
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.I)

# Elements that never hold an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_DROPPED = frozenset("""nav footer aside button select option input label dialog menu template svg canvas object audio video
script style textarea title noscript iframe xmp noembed noframes head""".split())
_PARAGRAPHS = frozenset("p pre td blockquote li dd div section article main figcaption h1 h2 h3 h4 h5 h6 body".split())
# An element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LIMITS = frozenset("ul ol dl table body html article section div main".split())
# What text counts for below an element that is named like something else.
_FAINT = 0.1
# Words of class names, ids and roles that mark what is not the article.
_OUTSIDE = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|respond|repl(?:y|ies)|cookies?|consent|
gdpr|notices?|alert\w*|popup|modal|overlay|sidebar\w*|widget\w*|share|sharing|social|related|recommend\w*|breadcrumbs?|menus?|nav|navbar|
navigation|footer|masthead|topbar|newsletter|subscri\w*|login|signup|search|toolbar|pagination|pager|complementary|contentinfo|skip)
(?:[\s_-]|\d|$)""", re.I | re.X)
# Names that tell what a layout has around the article, such as "has-sidebar".
_STATE = re.compile(r"(?<!\S)(?:(?:has|with|without|no|is)[_-]\S+|\S+[_-](?:open|opened|closed|enabled|disabled))(?!\S)", re.I)


class _Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "points", "outside", "faint", "worth")

    def __init__(self, tag: str, parent: "_Element | None", outside: bool = False, dropped: bool = False):
        self.tag, self.parent, self.outside, self.dropped = tag, parent, outside, dropped
        self.parts: list = []
        self.points = self.worth = 0.0
        self.faint = False


def _marks(attributes: str) -> tuple[str, bool]:
    """Class, id and role of an element, and whether it is hidden."""
    marks, hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role"):
            marks.append(value)
        else:
            hidden |= name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", "")
    return " ".join(marks), hidden


def _tree(html: str) -> _Element:
    """Elements and texts of a page; copes with missing and stray end tags and
    with quotation marks that never close. An unfinished tag or comment at the
    end of the page is no text. The time grows with the length of the page."""
    root = at = _Element("html", None)
    end, size = 0, len(html)
    lower = None
    while end < size:
        token = _TOKEN.search(html, end)
        text = html[end:token.start()] if token else html[end:]
        if text:
            at.parts.append(unescape(text) if "&" in text else text)
        if not token:
            break
        comment, closing, tag = token.groups()
        end = html.find("-->" if comment else ">", token.end()) + 1
        if not end:
            break
        if tag is None:
            end += 2 if comment else 0
            continue
        whole = _ATTRIBUTES.match(html, token.end(), token.end() + _LONGEST_TAG)
        end = whole.end() if whole else end
        attributes = html[token.end():end - 1]
        tag = tag.lower()
        if closing:
            open_ = at
            while open_ and open_.tag != tag:
                # A stray inline end tag does not close the block around it.
                open_ = None if tag not in _BLOCKS and open_.tag in _BLOCKS else open_.parent
            if open_ and open_.parent:
                at = open_.parent
            continue
        if tag in _BLOCKS:
            ended = _ENDS.get(tag, {"p"} if tag not in ("body", "html") else set())
            open_ = at
            while open_ and open_.tag not in ended and open_.tag not in _LIMITS:
                open_ = open_.parent
            if open_ and open_.tag in ended:
                at = open_.parent
        marks, hidden = _marks(attributes) if attributes.strip() else ("", False)
        # Some pages stand in one form as a whole.
        named = bool(marks) and bool(_OUTSIDE.search(_STATE.sub("", marks)))
        element = _Element(tag, at, tag == "form" or named and tag not in ("body", "article", "main"), hidden or tag in _DROPPED)
        if tag in ("article", "main") and not named:
            # What stands around an article is part of the layout, whatever its name.
            around = at
            while around and around.tag != "article":
                around.outside, around = False, around.parent
        at.parts.append(element)
        if tag in _RAW:
            lower = lower or html.lower()
            stop = lower.find(f"</{tag}", end)
            end = size if stop < 0 else stop
            at = element
        elif tag not in _VOID and not attributes.endswith("/"):
            at = element
    return root


def _weigh(element: _Element) -> tuple[int, int, int]:
    """Length, linked length and commas of the inline text of ``element``;
    blocks below it are weighed by themselves."""
    chars = links = commas = 0
    waiting = [(element, False)]
    while waiting:
        element, linked = waiting.pop()
        for part in element.parts:
            if isinstance(part, str):
                n = len(part.strip())
                chars, links, commas = chars + n, links + n * linked, commas + part.count(",")
            elif not part.dropped and part.tag not in _BLOCKS:
                waiting.append((part, linked or part.tag == "a"))
    return chars, links, commas


def _elements(element: _Element) -> Iterator[_Element]:
    """All elements below that are not dropped, in page order."""
    waiting = [element]
    while waiting:
        element = waiting.pop()
        yield element
        waiting += [p for p in reversed(element.parts) if not isinstance(p, str) and not p.dropped]


def _best(root: _Element) -> _Element | None:
    for element in _elements(root):
        element.faint = element.outside or element.parent is not None and element.parent.faint
        if element.tag not in _PARAGRAPHS:
            continue
        chars, links, commas = _weigh(element)
        if not chars:
            continue
        points = (1 + commas + min(chars / 100, 3)) * (1 - links / chars) * (_FAINT if element.faint else 1)
        around, depth = element.parent or element, 0
        while around and depth < 5:
            around.points += points / (1, 2, 6, 9, 12)[depth]
            around, depth = around.parent, depth + 1
    found = max((e for e in _elements(root) if e.points), key=lambda e: e.points * (1.5 if e.tag in ("article", "main") else 1), default=None)
    # An article element around the best container is the whole article.
    around = found
    while around:
        if around.tag == "article":
            return around
        around = around.parent
    return found


def _drop_outside(top: _Element) -> None:
    """Drop the elements below ``top`` that are named like something else than
    the article, except those with most of what counts."""
    found = list(_elements(top))
    for element in reversed(found):
        own = sum(len(p.strip()) for p in element.parts if isinstance(p, str)) * (_FAINT if element.faint else 1)
        element.worth = 0 if element.tag == "a" else own + sum(p.worth for p in element.parts if not isinstance(p, str) and not p.dropped)
    for element in found[1:]:
        element.dropped |= element.outside and element.worth <= top.worth / 2


def _reads_like_text(element: _Element, least: float) -> bool:
    inside = [_weigh(e) for e in _elements(element)]
    chars, links = sum(x[0] for x in inside), sum(x[1] for x in inside)
    return chars > 0 and links < 0.3 * chars and (element.points >= least or element.tag in _PARAGRAPHS - {"div", "section", "li", "td"})


def _blocks(element: _Element, out: list[list[str]]) -> None:
    """Texts of the blocks below, each a list of pieces. Iterates by hand, as
    pages nest elements deeper than Python nests calls."""
    waiting: list = [element]
    while waiting:
        part = waiting.pop()
        if part is None:
            out.append([])
        elif isinstance(part, str):
            out[-1].append(part)
        elif part.tag == "br":
            out[-1].append(" ")
        elif not part.dropped:
            edge = [None] if part.tag in _BLOCKS else []
            waiting += [*edge, *reversed(part.parts), *edge]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line."""
    root = _tree(html or "")
    for element in _elements(root):
        # A header is part of the page unless it stands inside the article.
        if element.tag == "header":
            around = element.parent
            while around and around.tag != "article":
                around = around.parent
            element.dropped = not around
    best = _best(root)
    if best is None:
        return ""
    chosen = [best]
    _drop_outside(best)
    if best.tag != "article" and best.parent:
        beside = best.parent.parts
        for part in beside:
            if not isinstance(part, str) and part is not best:
                part.dropped |= part.outside
                if not part.dropped:
                    _drop_outside(part)
        text = lambda p, least: p is best or not isinstance(p, str) and not p.dropped and _reads_like_text(p, least)
        kept = [i for i, p in enumerate(beside) if text(p, best.points * 0.2)]
        # Between two parts of the article, short ones belong to it as well.
        chosen = [p for p in beside[kept[0]:kept[-1] + 1] if isinstance(p, str) or text(p, 0)]
    out: list[list[str]] = [[]]
    for element in chosen:
        if not isinstance(element, str):
            out.append([])
        _blocks(element, out)
    lines = (" ".join("".join(block).split()) for block in out)
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the id and url, ``text`` and ``n_chars``.

    Menus, headers, footers, side bars, notices, adverts, forms, scripts and
    reader comments are left out. A NULL, empty or text-less page has an empty
    text; repeated rows each come back.
    """
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], names=["id", "url", "text", "n_chars"])

    kinds = dict(own.dtypes)
    return (own.mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars"))
