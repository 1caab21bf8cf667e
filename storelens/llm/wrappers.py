"""The main text of web pages, by wrappers learned from the pages of each host.

A wrapper is a union-free regular expression over a host's markup: blocks in
order, each once, optional or repeated, with slots for text.  It starts as one
page and is aligned with the next: blocks that only one side has become optional,
equal neighbours a repeated group, and text that differs a slot.  What the pages
of a host share, whatever they say, shows which block holds the article.
"""

from __future__ import annotations

import json
import re
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import append, map_batches, slices, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code em font i img kbd label mark q s samp small span strong sub sup time tt u var wbr br input".split())
_EMPTY = frozenset("area base col embed hr link meta param source track".split())
_CLOSES = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_MAIN = ("article", "main")
_CONTAINERS = frozenset("html body div section center form td".split())
_ASIDE_TAGS = frozenset("head title nav footer aside form button select menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored banner cookie cookies consent gdpr notice sidebar menu nav navigation navbar breadcrumb breadcrumbs comment comments "
    "replies respond disqus share sharing social related recommended promo newsletter subscribe popup modal footer header masthead complementary contentinfo".split()
)

#: Blocks of these can hold more text than the article.
_REMARKS = frozenset("comment comments replies respond disqus related recommended".split())

#: Text itself; its blocks are asides only by a whole name such as ``ad``, not by a part of one such as ``ad-hoc``.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th".split())

#: Further in, only articles and asides count as blocks of their own, and beyond twice the depth none do.
_DEPTH = 100

#: Names such as ``has-sidebar`` tell what else the page has, not what the block is.
_ABOUT_OTHERS = ("has-", "with-", "no-", "without-")


@lru_cache(10_000)
def _aside(label: str, inside_main: bool) -> bool:
    """Whether a block is a menu, footer, notice, advert, form or the like; a header inside the article is a part of it."""
    tag, _, names = label.partition(".")
    if tag in _MAIN or tag == "body":
        return False
    words = {w for n in names.split() if not n.startswith(_ABOUT_OTHERS) for w in ([n] if tag in _TEXT else re.split(r"[^a-z]+", n))}
    if inside_main:
        words.discard("header")
    return tag in _ASIDE_TAGS or (tag == "header" and not inside_main) or not _ASIDE_WORDS.isdisjoint(words)


def read_blocks(html: str | None):
    """(path, text) of each run of text between the borders of blocks; a path is a tuple of labels such as ``div.ad``.

    Pages may nest without limit; paths stay short enough to recurse over.
    """
    path: list[str] = []
    shown: list[int] = []  # how much of ``seen`` belongs to each block of the path
    seen: list[str] = []
    text: list[str] = []
    for m in _TOKEN.finditer(html or ""):
        tag = m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if text:
            yield tuple(seen), " ".join(unescape("".join(text)).split())
            text = []
        if m[2]:
            at = next((k for k in range(len(path) - 1, -1, -1) if path[k].partition(".")[0] == tag), None)
            if at is not None:
                del path[at:], shown[at:], seen[shown[-1] if shown else 0 :]
        elif tag not in _EMPTY:
            while path and path[-1].partition(".")[0] in ("p " + _CLOSES.get(tag, "")).split():
                del path[-1], shown[-1], seen[shown[-1] if shown else 0 :]
            names = " ".join(sorted({n for g in _NAMES.findall(m[4]) for n in "".join(g).lower().split() if not any(c.isdigit() for c in n)})) if m[4] else ""
            path.append(f"{tag}.{names}" if names else tag)
            if len(seen) < _DEPTH or (len(seen) < 2 * _DEPTH and (tag in _MAIN or _aside(path[-1], True))):
                seen.append(path[-1])
            shown.append(len(seen))
    if text:
        yield tuple(seen), " ".join(unescape("".join(text)).split())


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


# A node of a wrapper: [label, optional, repeated, words in its own slot, a hash of its text if always the same, nodes inside].
# The root has no label, and the number of pages in place of ``optional``.


def wrapper_of(html: str | None) -> list:
    """One page as a wrapper."""
    root = ["", 1, False, 0, None, []]
    for path, text in read_blocks(html):
        node = root
        for label in path:
            if not node[5] or node[5][-1][0] != label:
                node[5].append([label, False, False, 0, None, []])
            node = node[5][-1]
        if text:
            node[2] = node[2] or bool(node[3])
            same = _digest(text)
            node[4] = None if node[3] and node[4] != same else same
            node[3] += text.count(" ") + 1
    return root


def align(a: list, b: list) -> list:
    """The wrapper of everything that either one matches."""
    inside, left, right = [], a[5], b[5]
    if [n[0] for n in left] == [n[0] for n in right]:
        inside = [align(x, y) for x, y in zip(left, right)]
    else:
        for what, i, j, k, m in SequenceMatcher(None, [n[0] for n in left], [n[0] for n in right], False).get_opcodes():
            if what == "equal":
                inside += [align(x, y) for x, y in zip(left[i:j], right[k:m])]
            else:
                for node in [[n[0], True, *n[2:]] for n in left[i:j] + right[k:m]]:
                    if inside and inside[-1][0] == node[0]:
                        node = align(inside.pop(), node)
                        node[2] = True
                    inside.append(node)
    same = a[4] if a[4] == b[4] or not b[3] else b[4] if not a[3] else None
    return [a[0], a[1] or b[1] if a[0] else a[1] + b[1], a[2] or b[2], a[3] + b[3], same, inside]


def varies(node: list) -> bool:
    """Whether the wrapper has a slot: text that differs between pages or places."""
    return bool(node[3] and node[4] is None) or any(map(varies, node[5]))


def _encloses(node: list, size: int) -> bool:
    """Whether a block named like an aside is the page's layout: it has a main heading or article, and over half of ``size`` words."""
    tag, _, names = node[0].partition(".")
    if tag in _ASIDE_TAGS - {"form"} or not _REMARKS.isdisjoint(re.split(r"[^a-z]+", names)):
        return False
    heads = lambda n: n[0].partition(".")[0] in ("h1", *_MAIN) or any(map(heads, n[5]))
    return heads(node) and 2 * _size(node) > size


def _size(node: list) -> int:
    return node[3] + sum(map(_size, node[5]))


def main_block(wrapper: list) -> list[str]:
    """Path of the block that holds the article.

    That is the ``article`` or ``main`` with most text; without one, the
    innermost container with all the text that varies from page to page.
    """
    found = []
    slots = wrapper[1] > 1 and varies(wrapper)
    size = _size(wrapper)

    def words(node, path, main) -> int:
        if _aside(node[0], main) and (main or not _encloses(node, size)):
            return 0
        here = path + [node[0]] if node[0] else path
        is_main = node[0].partition(".")[0] in _MAIN
        total = (node[3] if node[4] is None or not slots else 0) + sum(words(n, here, main or is_main) for n in node[5])
        weight = total + 1
        if not here or is_main or node[0].partition(".")[0] in _CONTAINERS:
            found.append((is_main and not main, weight, len(here), here))
        return total

    words(wrapper, [], False)
    mains = [x for x in found if x[0]]
    if mains:
        return max(mains, key=lambda x: x[1])[3]
    most = max((x[1] for x in found), default=0)
    return max((x for x in found if x[1] == most), key=lambda x: x[2])[3] if found else []


def fixed_lines(wrapper: list, block: list[str]) -> list[str]:
    """Digests of the blocks inside ``block`` that say the same on every page, of three at least.

    Pages with the same heading may be copies of each other, so nothing is fixed there.
    """
    node = wrapper
    for label in block:
        node = next((n for n in node[5] if n[0] == label), None)
        if node is None or node[1] is True:
            return []
    headed = lambda n: (n[0].partition(".")[0] in ("h1", "h2") and n[4] is None and not n[2] and n[3] > 0) or any(map(headed, n[5]))
    if wrapper[1] < 3 or not block or not headed(node):
        return []

    def fixed(node, path):
        path = (*path, node[0])
        if node[3] and node[4] is not None and not node[2]:
            yield _digest("\n".join((*path, node[4])))
        for inner in node[5]:
            if not inner[1]:
                yield from fixed(inner, path)

    return list(fixed(node, block[:-1]))


def article_text(html: str | None, block: list[str], fixed: list[str] | None = None) -> str:
    """Text of the blocks inside ``block``, one a line, without those that ``fixed`` lists; a page without it gives its own main block's."""
    blocks = list(read_blocks(html))
    block = tuple(block or ())
    if not block or not any(p[: len(block)] == block for p, _ in blocks):
        block, fixed = tuple(main_block(wrapper_of(html))), None
    depth = next((k for k, label in enumerate(block) if label.partition(".")[0] in _MAIN), len(block) - 1 if block and block[-1].partition(".")[0] not in ("html", "body") else len(html or ""))
    lines = []
    for path, text in blocks:
        if text and path[: len(block)] == block and not any(_aside(label, k > depth) for k, label in enumerate(path) if k >= len(block)):
            if not fixed or _digest("\n".join((*path, _digest(text)))) not in fixed:
                lines.append(text)
    return "\n".join(lines)


def learn_wrappers(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """(host, wrapper): each host's wrapper as JSON.

    Every task aligns the pages it reads and passes on one wrapper per host, so
    a host with a third of all pages is a few small rows where they meet.
    Pages without a host share a wrapper.
    """

    def aligned(batches):
        found: dict = {}
        for batch in slices(batches, 1):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[name] = align(found[name], wrapper_of(value)) if name in found else wrapper_of(value)
            if len(found) > 20_000:
                yield {"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]}
                found = {}
        yield {"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]}

    def merged(batches):  # the rows of a host follow each other
        host, wrapper = None, None
        for batch in batches:
            done = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == host:
                    wrapper = align(wrapper, json.loads(value))
                else:
                    done += [(host, wrapper)] if wrapper else []
                    host, wrapper = name, json.loads(value)
            yield {"host": [h for h, _ in done], "wrapper": [json.dumps(w) for _, w in done]}
        if wrapper:
            yield {"host": [host], "wrapper": [json.dumps(wrapper)]}

    schema = "host string, wrapper string"
    parts = map_batches(pages.select(F.coalesce(host, F.lit("")), html), aligned, schema)
    return map_batches(parts.repartition("host").sortWithinPartitions("host", "wrapper"), merged, schema)


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", column: str = "article") -> DataFrame:
    """``pages`` with the string ``column``: the main text, one block a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, as is what stands in the article block of all
    pages of a host in the same words.  White space in a block is one space.  A NULL or
    empty page has the text ''.  Rows stay as they are; a column already named
    ``column`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    learned = stored(learn_wrappers(pages.select(host.alias("host"), F.col(html).alias("html"))), "wrappers")
    schema = "host string, main struct<block: array<string>, fixed: array<string>>"
    rules = stored(map_batches(learned, _rules, schema), "main-blocks")
    main, name = "main block of the host", "host of the page"  # names that no table has
    placed = pages.drop(column).join(rules.select(F.col("host").alias(name), F.to_json("main").alias(main)), host == F.col(name), "left").drop(name)
    texts = lambda html, main: [[article_text(h, **json.loads(m)) if m else article_text(h, []) for h, m in zip(html.to_pylist(), main.to_pylist())]]
    return append(placed, [html, main], texts, {"text": "string"}, column).withColumn(column, F.col(column)["text"]).drop(main)


def _rules(batches):
    for batch in batches:
        wrappers = [json.loads(w) for w in batch.column(1).to_pylist()]
        blocks = [main_block(w) for w in wrappers]
        yield {"host": batch.column(0), "main": [{"block": b, "fixed": fixed_lines(w, b)} for w, b in zip(wrappers, blocks)]}
