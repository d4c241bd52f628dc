"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of block-level
tags from the root to it. Per path, text length and punctuation are aggregated
over its blocks, a table or list counting as one; running text scores high, labels
and link lists low. Scores
are smoothed over neighbouring blocks, fused with the unsmoothed ones, and paths
well below the best one are dropped; inside a marked article only short links
at its edges are, so tables and reference lists stay. What names itself a menu, header, footer,
sidebar, notice, advert, form or comment never takes part, unless it turns out
to wrap most of the page's text. Inside an article only a whole class name or a role
says so ("share-buttons", not "share-prices"), never an id, which may name a heading. Where a marked article holds most of the text,
other paths do not take part either.

NULL and empty pages, and pages without content, give an empty text. Unclosed
tags and comments are tolerated; malformed tags count as text. Pages are read one by
one, so repeated rows get equal texts, and an empty table gives an empty result.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Paths below this share of the page's best score are no content.
LEAST_SHARE = 0.1
#: Links of fewer characters on average are labels ("Share", "Next page"), not references.
LABEL_CHARS = 30
#: Tags whose text is never shown or never content.
DROPPED_TAGS = frozenset(
    "head title script style noscript template iframe object svg canvas nav footer aside form button select textarea "
    "input label menu dialog".split()
)
#: Words in a class, id or role that mark what surrounds an article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent notice popup modal "
    "overlay newsletter subscribe subscription sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer comment "
    "comments disqus respond related recommended share sharing social widget toolbar pagination complementary contentinfo search".split()
)
#: Those of them, with forms, that also stand on wrappers around a whole page; they stay if they hold most of its text.
WRAPPER_NAMES = frozenset("sidebar aside header menu nav navbar navigation banner widget toolbar search overlay modal form".split())
#: Words of a class that tells what an element has or how the page is set, not what it is: "has-sidebar", "comments-open".
STATE_WORDS = frozenset("has have no not with without and open closed".split())
#: Words that go with those names in a class that says what an element is.
PART_WORDS = frozenset(
    "area bar block body box button buttons container content count form head group icons inner item items link links list "
    "module page panel post posts row section site slot thread title top bottom left right unit wrap wrapper".split()
)
#: Tags whose parts are scored together.
GROUPED_TAGS = frozenset("table ul ol dl".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that run inside a line of text and so do not end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rb rt rp s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes, if it is still open in the same container.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.!?。！？]")
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")


def _dropped_names(tag: str, attributes: str, in_article: bool) -> set[str]:
    """What marks an element as no content: its tag, or words of its class, id or role."""
    if tag in DROPPED_TAGS:
        return {tag if tag == "form" else "tag"}
    if tag == "header" and not in_article:
        return {"tag"}
    if "=" not in attributes or tag in ("html", "body") or tag in ("article", "main") and "comment" not in attributes.lower():
        return set()
    found = set()
    for kind, *value in _NAMES.findall(attributes):
        if kind.lower() == "id" and (in_article or tag in HEADINGS):
            continue
        for name in "".join(value).lower().split():
            # What follows two dashes is a variant of the element: "menu--open" is a menu.
            words = set(re.split(r"[^a-z]+", name.split("--")[0])) - {""}
            marks = words & (DROPPED_NAMES if in_article else DROPPED_NAMES | {"header"})
            if not words & STATE_WORDS and (not in_article or words <= marks | PART_WORDS):
                found |= marks
    return found


def _prose(text: str, linked: int) -> int:
    """Characters outside links, if the text has a sentence end."""
    return max(0, len(text) - linked) if _SENTENCE_END.search(text) else 0


def _blocks(page: str) -> list[tuple[str, bool, str, int, int]]:
    """Each text block's path, whether it lies in an article, its text, the length of its link text, and its table or list.

    Paths end at the outermost table or list, which are numbered from 1; 0 is for blocks outside them."""
    found, parts = [], []
    # Open block-level tags: path, dropped, in an article, the possible wrappers around their content, table or list, name.
    stack: list[tuple[str, bool, bool, tuple[int, ...], int, str]] = [("", False, False, (), 0, "")]
    groups = 0
    # Per possible wrapper the prose in it; the first is the page.
    held = [0]
    links, linked, at = 0, 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not stack[-1][1]:
            path, _, in_article, wrappers, group, _ = stack[-1]
            found.append((path, in_article, text, linked, group, wrappers))
            for wrapper in (0, *wrappers):
                held[wrapper] += _prose(text, linked)
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(html.unescape(piece))
            linked += len(piece) if links else 0

    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing, attributes = m[2] or m[5], m[4] or m[7] or ""
        if tag in INLINE_TAGS and not _dropped_names(tag, attributes, True):
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = max(0, links + (-1 if closing else 1))
            continue
        if tag in VOID_TAGS and tag not in INLINE_TAGS:
            finish()
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][-1] == tag), 0)
            if depth:
                finish()
                del stack[depth:]
            continue
        finish()
        ended = CLOSED_BY.get(tag, set()) | {"p"}
        while stack[-1][-1] in ended:
            stack.pop()
        path, dropped, in_article, wrappers, group, _ = stack[-1]
        names = _dropped_names(tag, attributes, in_article)
        if names and names <= WRAPPER_NAMES and not dropped:
            wrappers += (len(held),)
            held.append(0)
            names = set()
        if not group:
            path = f"{path}/{tag}"
            if tag in GROUPED_TAGS:
                groups += 1
                group = groups
        stack.append((path, dropped or bool(names), in_article or tag in ("article", "main"), wrappers, group, tag))
    add(page[at:])
    finish()
    return [tuple(block) for *block, wrappers in found if all(2 * held[w] > held[0] for w in wrappers)]


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by an empty line."""
    blocks = _blocks(page or "")
    prose = [_prose(text, linked) for _, _, text, linked, _ in blocks]
    inside = sum(size for size, block in zip(prose, blocks) if block[1])
    marked = any(block[1] for block in blocks) and 2 * inside >= sum(prose)
    if marked:
        blocks = [block for block in blocks if block[1]]
    if not blocks:
        return ""
    sums, units = defaultdict(lambda: [0, 0, 0, 0]), defaultdict(set)
    for k, (path, _, text, linked, group) in enumerate(blocks):
        for i, value in enumerate((1, len(text), len(_PUNCTUATION.findall(text)), min(linked, len(text)))):
            sums[path][i] += value
        units[path].add(group or -k)
    ratios = {
        path: math.log1p(size / len(units[path])) * (1 + math.log1p(marks / len(units[path]))) * (1 - 0.9 * linked / size)
        for path, (_, size, marks, linked) in sums.items()
    }
    row = [ratios[path] for path, *_ in blocks]
    smooth = defaultdict(float)
    for k, (path, *_) in enumerate(blocks):
        near = row[max(0, k - 1) : k + 2]
        smooth[path] += (sum(near) + row[k]) / (len(near) + 1) / sums[path][0]
    fused = {path: math.sqrt(ratios[path] * smooth[path]) for path in ratios}
    least = LEAST_SHARE * max(fused.values())
    kept = [fused[path] >= least for path, *_ in blocks]
    if marked:
        first, last = kept.index(True), len(kept) - 1 - kept[::-1].index(True)
        for k, (path, *_) in enumerate(blocks):
            n, size, _, linked = sums[path]
            kept[k] |= first < k < last or 2 * linked < size or size >= LABEL_CHARS * n
    return "\n\n".join(block[2] for block, stays in zip(blocks, kept) if stays)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page its id, address, main text and that text's length in characters."""

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                texts = [main_text(page.as_py()) for page in some.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    columns = F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
    return pages.select(*columns).mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
