"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a nested stream of elements and texts.  Neighbouring groups of equal elements fold into one repeated group.
The pages of a host are aligned one after another: what only some of them have becomes optional, and texts
that differ become slots.  The result is a regular expression without alternatives, the host's wrapper.  It
tells article slots from fixed texts and link lists; each page is then matched with it.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.url_trust import host_and_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav header footer aside form button menu dialog head".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disclaimer footer header menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT = frozenset("no not non without has have with hide".split())
PARTS = frozenset(
    "area bar block body bottom box column container entry form group inner item items left links list primary respond right secondary "
    "section slot thread top unit widget widgets wrap wrapper".split()
)
PROSE = frozenset("p li td dd blockquote figcaption h1 h2 h3 h4 h5 h6".split())
WHOLE = frozenset("html body main article".split())
MAIN = frozenset("article main articlebody".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Browsers, too, end the nesting of elements at a few hundred.
MOST_DEPTH, LONGEST_UNIT, HELD_HOSTS = 400, 4, 20_000
# A text is fixed on a host only if this many pages have its place.
SURE_PAGES = 5
# Pages that are aligned before elements that only one of them has are dropped, and partitions merged by one task.
GROUP_PAGES, GROUP_PARTITIONS = 256, 64

# A node is [signature, optional, repeated, pages, characters, characters in links, text's checksum or -1, texts, children,
# votes: pages with that checksum less those with others, checksum of the one page that has this text or -1 if several do].
SIGN, OPTIONAL, REPEATED, PAGES, CHARS, LINKED, CHECK, TEXTS, CHILDREN, VOTES, WITNESS = range(11)


def _node(sign: str) -> list:
    return [sign, False, False, 1, 0, 0, 0, [], [], 1, 0]


def _marks(attributes: str) -> list[str]:
    """Class names, ids and roles in lower case, without numbers."""
    values = ((m[2] or m[3] or m[4] or "").lower().split() for m in ATTRIBUTE.finditer(attributes))
    return [x for value in values for x in ("-".join(re.findall("[a-z]+", y)) for y in value) if x]


def _is_listed(marks: list[str]) -> bool:
    """Whether a name ends in one of OUTSIDE_WORDS or is one with a part or place of it, like `comment-list` and `sidebar-left`.

    `no-sidebar` and `has-sidebar` tell of a layout.
    """
    for mark in marks:
        first, *after = mark.split("-")
        *before, last = mark.split("-")
        if last in OUTSIDE_WORDS and LAYOUT.isdisjoint(before) or first in OUTSIDE_WORDS and PARTS.issuperset(after):
            return True
    return False


def parse(page: str) -> tuple[list, list[str]]:
    """The page's root node, whose nodes list the numbers of their texts, and the texts in page order.

    Elements deeper than MOST_DEPTH have no node of their own: their texts belong to the deepest node around them, and
    those of menus, notices and the like are left out.
    """
    root = _node("")
    stack, texts, open_text, links, at = [("", root)], [], [], 0, 0
    deep: list[tuple[str, bool]] = []
    opened: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join("".join(open_text).split())
        open_text.clear()
        if text and not opened[""]:
            node = stack[-1][1]
            node[TEXTS].append(len(texts))
            node[CHARS] += len(text)
            node[LINKED] += min(len(text), linked[0])
            node[CHECK] = crc32(text.encode(), node[CHECK])
            texts.append(text)
        linked[0] = 0

    linked = [0]

    def add(raw: str) -> None:
        if raw:
            open_text.append(html.unescape(raw))
            linked[0] += len(raw) if links else 0

    def close_deep() -> str:
        name, outside = deep.pop()
        opened[name] -= 1
        opened[""] -= outside
        return name

    for found in TOKEN.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        marks = _marks(found[4]) if found[4] else []
        if name == "br":
            open_text.append(" ")
        elif name in INLINE and (found[2] or not _is_listed(marks)) and name not in (x[0] for x in stack[1:]):
            links = max(0, links + (-1 if found[2] else 1)) if name == "a" else links
        elif name in EMPTY:
            flush()
        elif found[2]:
            flush()
            if opened[name]:
                while close_deep() != name:
                    pass
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    deep.clear()
                    opened.clear()
                    break
        else:
            flush()
            last = (deep or stack)[-1][0]
            if last == "p" or last in CLOSES_ITSELF.get(name, ()):
                close_deep() if deep else stack.pop()
            if deep or len(stack) >= MOST_DEPTH:
                outside = name in OUTSIDE or name not in WHOLE and _is_listed(marks)
                deep.append((name, outside))
                opened[name] += 1
                opened[""] += outside
            else:
                node = _node(" ".join((name, *sorted(set(marks)))))
                stack[-1][1][CHILDREN].append(node)
                stack.append((name, node))
    add(page[at:])
    flush()
    _fold(root)
    return root, texts


def _merge(a: list, b: list, pages: bool) -> None:
    """Take b into a: the same element of other pages, or with pages false another one of the same page."""
    a[OPTIONAL] |= b[OPTIONAL]
    a[REPEATED] |= b[REPEATED]
    a[PAGES] += b[PAGES] if pages else 0
    a[CHARS] += b[CHARS]
    a[LINKED] += b[LINKED]
    if a[CHECK] == b[CHECK]:
        a[VOTES] += b[VOTES] if pages else 0
        a[WITNESS] = a[WITNESS] if a[WITNESS] == b[WITNESS] else -1
    elif not pages:
        a[CHECK] = -1
    else:
        more = a[VOTES] - b[VOTES]
        a[CHECK], a[WITNESS] = (a[CHECK], a[WITNESS]) if more > 0 else (b[CHECK], b[WITNESS]) if more < 0 else (-1, -1)
        a[VOTES] = abs(more)
    a[TEXTS] = a[TEXTS] + b[TEXTS]
    a[CHILDREN] = align(a[CHILDREN], b[CHILDREN], pages)


def _fold(node: list) -> None:
    """Turn neighbouring groups of equal elements into one repeated group, from the inside out."""
    for child in node[CHILDREN]:
        _fold(child)
    for unit in range(1, LONGEST_UNIT + 1):
        kept: list = []
        for child in node[CHILDREN]:
            kept.append(child)
            if len(kept) >= 2 * unit and all(kept[-i][SIGN] == kept[-i - unit][SIGN] for i in range(1, unit + 1)):
                for old, new in zip(kept[-2 * unit : -unit], kept[-unit:], strict=True):
                    _merge(old, new, False)
                    old[REPEATED] = True
                del kept[-unit:]
        node[CHILDREN] = kept


def _matched(a: list, b: list) -> list[tuple[list | None, list | None]]:
    """Elements of two streams side by side, None where one has no counterpart."""
    left, right = [x[SIGN] for x in a], [x[SIGN] for x in b]
    if left == right:
        return list(zip(a, b, strict=True))
    out: list = []
    for kind, i, k, j, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        out += zip(a[i:k], b[j:m], strict=True) if kind == "equal" else [*((x, None) for x in a[i:k]), *((None, x) for x in b[j:m])]
    return out


def align(a: list, b: list, pages: bool) -> list:
    """One stream that covers both; elements that one of them lacks become optional."""
    out = []
    for x, y in _matched(a, b):
        if x and y:
            _merge(x, y, pages)
        else:
            (x or y)[OPTIONAL] = True
        out.append(x or y)
    return out


def _bare(node: list, page: int) -> list:
    return [*node[:TEXTS], [], [_bare(x, page) for x in node[CHILDREN]], node[VOTES], page]


def _drop_single(node: list) -> None:
    node[CHILDREN] = [x for x in node[CHILDREN] if x[PAGES] > 1]
    for child in node[CHILDREN]:
        _drop_single(child)


def add_wrapper(sums: list, wrapper: list) -> None:
    """Align a page or wrapper with sums, a list of at most two: the wrapper of the open group of pages, and that of the full ones.

    What only one page of a full group has is dropped, so elements named after their article do not add up.
    """
    if not sums or sums[0] is None:
        sums[:1] = [wrapper]
    else:
        _merge(sums[0], wrapper, True)
    if sums[0][PAGES] >= GROUP_PAGES:
        _drop_single(sums[0])
        if len(sums) > 1:
            _merge(sums[1], sums[0], True)
        else:
            sums.append(sums[0])
        sums[0] = None


def whole_wrapper(sums: list) -> list:
    first, *other = (x for x in sums if x)
    for x in other:
        _merge(first, x, True)
    return first


def _is_main(node: list) -> bool:
    return not MAIN.isdisjoint(node[SIGN].split())


def _mains(node: list) -> int:
    """Number of article elements in a node that lie in no other one."""
    return 1 if _is_main(node) else sum(map(_mains, node[CHILDREN]))


def _has_title(node: list) -> bool:
    return node[SIGN].split(" ")[0] == "h1" or any(map(_has_title, node[CHILDREN]))


def main_texts(page: list, wrapper: list | None) -> list[int]:
    """Numbers of the page's texts that belong to its article.

    Elements that by name or class are menus, notices and the like never do, unless they hold all article elements, or
    on a page without any, its title and most of its text.  The wrapper rules out texts that different pages of the host
    share.  Outside article elements, lists of links are left out, and what remains there counts only if it is longer than
    the article elements.  A page on which nothing differs from the host's others keeps its article elements.
    """
    inside: list[int] = []
    chosen: dict[bool, list[int]] = {True: [], False: []}
    sizes = {True: 0, False: 0}
    held: dict[int, tuple[int, int]] = {}
    mains = _mains(page)

    def measure(node: list) -> tuple[int, int]:
        """Characters of a whole element, and those in links."""
        chars, linked = node[CHARS], node[LINKED]
        for child in node[CHILDREN]:
            more = measure(child)
            chars, linked = chars + more[0], linked + more[1]
        held[id(node)] = chars, linked
        return chars, linked

    def is_outside(node: list) -> bool:
        name, *marks = node[SIGN].split()
        if name in OUTSIDE or name in WHOLE or not _is_listed(marks):
            return name in OUTSIDE
        return _mains(node) < mains if mains else 2 * held[id(node)][0] < held[id(page)][0] or not _has_title(node)

    def is_link_list(node: list, seen: list, around: list) -> bool:
        chars, linked = held[id(around)]
        return 2 * seen[LINKED] > seen[CHARS] and (node[SIGN].split(" ")[0] not in PROSE or 2 * linked > chars)

    def walk(node: list, model: list | None, around: list, main: bool) -> None:
        if node[SIGN]:
            if is_outside(node):
                return
            main = main or _is_main(node)
        seen = model or node
        if main:
            inside.extend(node[TEXTS])
        shared = seen[PAGES] >= SURE_PAGES and seen[WITNESS] == -1 and 2 * seen[VOTES] >= seen[PAGES]
        if not (shared and node[CHECK] == seen[CHECK] != -1) and (main or not is_link_list(node, seen, around)):
            chosen[main].extend(node[TEXTS])
            sizes[main] += node[CHARS]
        models = {id(x): y for x, y in _matched(node[CHILDREN], model[CHILDREN]) if x} if model else {}
        for child in node[CHILDREN]:
            walk(child, models.get(id(child)), node, main)

    measure(page)
    walk(page, wrapper, page, False)
    return sorted(chosen[True] + chosen[False] if sizes[False] > sizes[True] else chosen[True] or inside)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of the partition."""
    held: dict[str | None, list] = {}

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.string()), pa.array([json.dumps(whole_wrapper(x)) for x in held.values()], pa.string())], ["host", "wrapper"]
        )

    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            root, texts = parse(page or "")
            add_wrapper(held.setdefault(host, []), _bare(root, crc32("\n".join(texts).encode())))
        if len(held) > HELD_HOSTS:
            yield rows()
            held.clear()
    yield rows()


def _join_wrappers(group: pa.Table) -> pa.Table:
    sums: list = []
    for wrapper in sorted(group.column("wrapper").to_pylist()):
        add_wrapper(sums, json.loads(wrapper))
    return pa.table({"host": group.column("host")[:1], "wrapper": [json.dumps(whole_wrapper(sums))]})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, known = [], {}
        for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
            if wrapper and wrapper not in known:
                known = {wrapper: json.loads(wrapper)}
            root, parts = parse(page or "")
            texts.append(" ".join(parts[i] for i in main_texts(root, known.get(wrapper))))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and text, the article's blocks joined by single spaces.

    pages has page_id, url and html; other columns are ignored.  A null, empty or broken page gives what text it
    has, or an empty one.  Pages without a host share one wrapper.  Repeated pages count as one when it comes to texts that
    pages share.
    """
    host, _ = host_and_path()
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = hosted.select("host", "html").mapInArrow(_infer, "host string, wrapper string")
    # A host's wrappers come from many partitions: some of them at a time first, then the few that are left.
    some = F.floor(F.spark_partition_id() / GROUP_PARTITIONS).alias("some")
    for keys in (["host", "some"], ["host"]):
        wrappers = wrappers.select("*", some).groupBy(*keys).applyInArrow(_join_wrappers, "host string, wrapper string")
    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, pages.select("page_id", "url").schema.add("text", "string")
    )
