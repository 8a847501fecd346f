"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with the path of block elements from
the root down to it. Per path, the text outside links and its punctuation are
added up and divided by the number of blocks: running text scores high on
both, menus and labels on neither. The two ratios are smoothed over paths that
share most of their way and fused into one score. Blocks on paths that reach a
share of the page's best score are running text, and show where the content
is. The elements that hold them are then taken whole, so that the lists,
tables, captions and headings between the paragraphs stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import text_slices

THRESHOLD = 0.12
SHARED_WAY = 0.6  # weight of a path one step away when smoothing
MOST = 0.8  # share of the running text that the main element holds

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<skip>noscript|template|iframe|svg|select|object)(?=[\s/>])(?:[^>]*/>|[^>]*>.*?</(?P=skip)\s*>|[^>]*>)
    | <[!?][^>]*>
    | </(?P<close>[a-z][^\s/>]*)[^>]*>
    | <(?P<open>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)>""",
    re.S | re.I | re.X,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new sibling of these kinds ends without a closing tag.
_ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
#: Elements that can hold a whole text; all others are parts of one.
_HOLDERS = frozenset("article body center div html main td th".split())
_NEVER_CONTENT = frozenset("nav footer aside form menu button dialog".split())
_MARK = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Words in the names of elements that are no part of a text, and endings that are joined to them.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|footer|sidebar|complementary"
    r"|comments?|disqus|respond|replies|cookies?|consent|notice|alert|popup|modal|share|sharing|social|related"
    r"|newsletter|subscribe|login|search|pagination|pager|masthead|skip)"
    r"(?:area|bar|box|by\w+|content|form|links?|list|posts?|section|widget|wrap|wrapper)?(?=$|[\s_-])",
    re.I,
)
#: Words that may stand beside those in an id that names furniture, as in ``main-menu``.
_NEUTRAL = frozenset(
    "area bar bottom box button buttons container content form global header inner left links list main outer primary "
    "right secondary section site the top widget wrap wrapper".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?…¿¡、。，！？،؟।]")


@dataclass(eq=False)
class _Block:
    path: tuple[str, ...]
    within: tuple[tuple[int, str], ...]  # number and name of each element on the path
    barred: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_furniture(name: str, attributes: str, inside: bool) -> tuple[bool, str]:
    """Whether an element's class or role marks it as no part of a text, and
    the name that tells it apart on a path: its first class or, for elements
    that can hold a whole text, its id. As a mark, an id counts only outside an
    article, not on headings, and only if all of its words fit: a section on
    related work may have ``related-work`` as its id."""
    marks = {"class": "", "id": "", "role": ""}
    for kind, value in _MARK.findall(attributes):
        marks[kind.lower()] = _HUMP.sub("-", value.strip("\"'"))
    found = bool(_FURNITURE.search(marks["class"]) or _FURNITURE.search(marks["role"]))
    if not found and not inside and not re.fullmatch("h[1-6]", name) and _FURNITURE.search(marks["id"]):
        found = not set(re.split(r"[\s_\d-]+", _FURNITURE.sub("", marks["id"]).lower())) - _NEUTRAL - {""}
    return found, next(iter((marks["class"] or (marks["id"] if name in _HOLDERS else "")).split()), "")


def page_blocks(page: str) -> list[_Block]:
    """Text blocks in page order. A block is the text between two starts or
    ends of block elements; line breaks and other markup in it are white space
    or nothing."""
    stack: list[tuple[str, str, bool, int]] = []  # element, its label, whether it or one above it is no content, its number
    blocks, links, at, count = [], 0, 0, 0
    block = None

    def text(piece: str):
        nonlocal block
        if not piece:
            return
        if block is None:
            if piece.isspace():
                return
            path, within = tuple(e[1] for e in stack), tuple((e[3], e[0]) for e in stack)
            block = _Block(path, within, bool(stack) and stack[-1][2])
            blocks.append(block)
        piece = html.unescape(piece) if "&" in piece else piece
        block.parts.append(piece)
        block.linked += len(piece) if links else 0

    for token in _TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        if name := token["close"]:
            name = name.lower()
            if name == "a":
                links = max(0, links - 1)
            if name in _BLOCKS:
                block = None
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
        elif name := token["open"]:
            name = name.lower()
            if name == "a":
                links = 1
            elif name == "br":
                text(" ")
            if name not in _BLOCKS:
                continue
            block, links = None, 0
            if name in _VOID:
                continue
            while stack and (stack[-1][0] == "p" or name in _ENDED_BY.get(stack[-1][0], ())):
                stack.pop()
            inside = any(e in ("article", "main") for e, *_ in stack)
            furniture, label = _is_furniture(name, token["attributes"] or "", inside)
            barred = (
                bool(stack and stack[-1][2])
                or name in _NEVER_CONTENT
                or (name == "header" and not inside)
                or (name not in ("html", "body", "article", "main") and furniture)
            )
            count += 1
            stack.append((name, f"{name}.{label}" if label else name, barred, count))
        elif token["raw"] or token["skip"]:
            text(" ")
    text(page[at:])
    return blocks


def _smoothed(ratios: dict[tuple[str, ...], tuple[float, float]]) -> dict[tuple[str, ...], list[float]]:
    """Each path's ratios plus those of all others, which count less by
    ``SHARED_WAY`` for every step between the two. Sums go up the tree of
    paths and down again, so many paths take no longer than their steps."""
    below = {path: list(values) for path, values in ratios.items()}
    for path in ratios:
        while path and path[:-1] not in below:
            path = path[:-1]
            below[path] = [0.0, 0.0]
    order = sorted(below, key=len)
    for path in reversed(order[1:]):
        for k in (0, 1):
            below[path[:-1]][k] += SHARED_WAY * below[path][k]
    around = {order[0]: below[order[0]]}
    for path in order[1:]:
        above = around[path[:-1]]
        around[path] = [own + SHARED_WAY * (above[k] - SHARED_WAY * own) for k, own in enumerate(below[path])]
    return around


def _holder(block: _Block) -> int:
    """The element whose text a block belongs to: the outermost article around
    it, else the nearest element that can hold a whole text; 0 is the page."""
    articles = [k for k, name in block.within if name == "article"]
    return articles[0] if articles else next((k for k, name in reversed(block.within) if name in _HOLDERS), 0)


def _content_elements(running: list[_Block]) -> set[int]:
    """Elements to take whole, given the page's running text: the smallest one
    with most of that text, and those of the other running blocks unless they
    reach around it."""
    held: Counter[int] = Counter()
    above: dict[int, tuple[int, ...]] = {0: ()}
    for block in running:
        last, way = _holder(block), [0]
        for k, name in block.within:
            if way[-1] == last:
                break
            if name in _HOLDERS:
                above.setdefault(k, tuple(way))
                way.append(k)
        for k in way:
            held[k] += len(block.text)
    main = max((k for k in held if held[k] >= MOST * held[0]), key=lambda k: len(above[k]))
    return {main} | {k for k in map(_holder, running) if k not in above[main]}


def _heads(title: _Block, text: _Block) -> bool:
    """Whether a block is a top heading that stands directly in an element
    around the text."""
    return title.within[-1:] != () and title.within[-1][1] == "h1" and title.within[:-1] == text.within[: len(title.within) - 1]


def main_text(page: str | None) -> str:
    """The content blocks of a page joined by line breaks; empty if none."""
    blocks = [b for b in page_blocks(page or "") if not b.barred and b.text]
    if not blocks:
        return ""
    sums: dict[tuple[str, ...], list[float]] = {}
    for block in blocks:
        words = block.text
        total = sums.setdefault(block.path, [0, 0, 0])
        total[0] += max(0, len(words) - block.linked)
        total[1] += len(_PUNCTUATION.findall(words)) if block.linked < len(words) / 2 else 0
        total[2] += 1
    ratios = {path: (length / n, 1 + marks / n) for path, (length, marks, n) in sums.items()}
    score = {path: length * marks for path, (length, marks) in _smoothed(ratios).items() if path in ratios}
    least = THRESHOLD * max(score.values())
    running = [b for b in blocks if score[b.path] >= least]
    whole, kept = _content_elements(running), set(running)
    start = blocks.index(running[0])
    kept.update(b for b in blocks[:start] if _heads(b, running[0]))
    return "\n".join(b.text for b in blocks if b in kept or 0 in whole or any(k in whole for k, _ in b.within))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per page: the id, the columns named in ``keep``, and ``text``.

    Character references are decoded, white space within a block becomes one
    space, blocks stand in page order on a line each. Null and empty pages and
    pages without content have an empty text.
    """

    def run(batches):
        for piece in text_slices(batches, "_html"):
            texts = [main_text(page) for page in piece.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(texts, pa.string())], names=[*piece.schema.names[:-1], "text"]
            )

    rows = pages.select(id_col, *keep, F.col(html_col).cast("string").alias("_html"))
    return rows.mapInArrow(run, rows.withColumnRenamed("_html", "text").schema)
