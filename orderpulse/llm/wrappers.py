"""Extract the main text of web pages with wrappers learnt from each host's own pages.

A wrapper is a regular expression over blocks without alternatives: a sequence
of elements, some optional and some in repeated groups, with slots for text.
Pages of one host are aligned one after another. Where they differ, elements
become optional, elements that come again form a repeated group, and texts
that differ leave an open slot; a text that never changes is part of the
host's template.
"""

from __future__ import annotations

import html
import pickle
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.url_filters import host
from orderpulse.session import shared_root

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOISE_TAGS = set("aside button dialog footer form head menu nav search select textarea title".split())
NOISE_NAMES = set("""ad ads adsense advert advertisement adverts announcement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies share sharing sidebar
signup social sponsor sponsored subscribe toolbar widget""".split())
NOISE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|object|canvas|audio|video)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)/?>|<[!?][^>]*+>|<[a-z/][^<>]*+>?|[^<]++|<""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
BESIDE = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S+")
WHOLE = {"html", "body", "main"}
MAX_DEPTH = 60
SEEN_OFTEN = 3
MERGED_GROUPS = 100  # groups in which the wrappers of one host are first merged
BROADCAST_BYTES = 8 << 20


class Element:
    """One element of a page or wrapper: its inner elements by mark, and what is known of its own text."""

    __slots__ = ("inner", "optional", "repeated", "texts", "text")

    def __init__(self):
        self.inner: dict[str, Element] = {}
        self.optional = self.repeated = False
        self.texts, self.text = 0, None  # number of texts seen here; their hash if all are equal

    def __getstate__(self):
        return self.inner, self.optional, self.repeated, self.texts, self.text

    def __setstate__(self, state):
        self.inner, self.optional, self.repeated, self.texts, self.text = state

    def see(self, texts: int, text: int | None) -> None:
        self.text = text if not self.texts or self.text == text else None if texts else self.text
        self.texts += texts

    def pattern(self, mark: str = "") -> str:
        """The wrapper as a regular expression; #text is an open slot."""
        body = ("#text" if self.text is None else "#same") * bool(self.texts)
        group = False
        for name, element in self.inner.items():
            body += "(" * (element.repeated and not group) + ")+" * (group and not element.repeated) + element.pattern(name)
            group = element.repeated
        body += ")+" * group
        return f"(<{mark}>{body})?" if self.optional else f"<{mark}>{body}" if mark else body


def join_elements(sequence: list[tuple[str, Element]]) -> dict[str, Element]:
    """Inner elements by mark; marks that come again are merged, and all between them joins their repeated group.

    There is one such group at most: what lies between two of them joins both.
    """
    last = {mark: at for at, (mark, _) in enumerate(sequence)}
    merged: dict[str, Element] = {}
    reach = -1
    for at, (mark, element) in enumerate(sequence):
        reach = max(reach, last[mark] if last[mark] > at else -1)
        element.repeated |= at <= reach
        if mark in merged:
            align(merged[mark], element)
        else:
            merged[mark] = element
    groups = [at for at, element in enumerate(merged.values()) if element.repeated]
    for element in list(merged.values())[groups[0]:groups[-1]] if groups else ():
        element.repeated = True
    return merged


def align(wrapper: Element, page: Element) -> None:
    """Widen ``wrapper`` until it also covers ``page``."""
    wrapper.see(page.texts, page.text)
    wrapper.optional |= page.optional
    wrapper.repeated |= page.repeated
    left, right = list(wrapper.inner.items()), list(page.inner.items())
    marks = [m for m, _ in left], [m for m, _ in right]
    if marks[0] == marks[1]:
        for (_, a), (_, b) in zip(left, right):
            align(a, b)
        return
    out = []
    for kind, i, j, k, n in SequenceMatcher(None, *marks, autojunk=False).get_opcodes():
        if kind == "equal":
            for (mark, a), (_, b) in zip(left[i:j], right[k:n]):
                align(a, b)
                out.append((mark, a))
            continue
        for mark, element in left[i:j] + right[k:n]:
            element.optional = True
            out.append((mark, element))
    wrapper.inner = join_elements(out)


def is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the tag or role of an element says that it is side matter."""
    if tag in NOISE_TAGS or tag == "header" and not in_article:
        return True
    return any(name.lower() == "role" and not NOISE_ROLES.isdisjoint(re.split(r"[^a-z]+", "".join(values).lower())) for name, *values in NAMES.findall(attributes))


def is_named_noise(tag: str, attributes: str) -> bool:
    """Whether class or id say so. Names like has-sidebar tell what is inside or beside, not what the element is."""
    if tag in WHOLE:
        return False
    names = " ".join("".join(values).lower() for name, *values in NAMES.findall(attributes) if name.lower() != "role")
    return not NOISE_NAMES.isdisjoint(re.split(r"[^a-z]+", BESIDE.sub(" ", names)))


def blocks(page: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """(path of marks, inside an article, text) of every block of text outside menus, adverts and other side matter.

    An element whose class or id sounds like side matter is none if it holds a
    main element, or an article with more text than all that is outside such elements.
    """
    found: list[tuple[tuple[str, ...], bool, str, tuple[int, ...], int]] = []
    named: list[int] = []  # open elements that sound like side matter, by number
    around: list[tuple[int, ...]] = []  # those around each article
    inner: list[int] = []  # open articles, by number
    cleared: set[int] = set()
    count = 0
    text: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, noise, article, named
    path: list[str] = []
    noise = article = 0

    def end_block() -> None:
        if text:
            if not noise and (line := " ".join(html.unescape("".join(text)).split())):
                found.append((tuple(path[:MAX_DEPTH]), article > 0, line, tuple(named), inner[-1] if inner else -1))
            text.clear()

    def close(at: int) -> None:
        nonlocal noise, article
        end_block()
        for _, was_noise, was_article, was_named in stack[at:]:
            noise -= was_noise
            article -= was_article
            if was_article:
                inner.pop()
            if was_named:
                named.pop()
        del stack[at:], path[at:]

    for token in TOKEN.finditer(page):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        if tag in ("br", "hr"):
            text.append(" ")
        if tag in VOID:
            continue
        if token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), -1)
            if at >= 0:
                close(at)
            continue
        side = bool(token[4] or tag in NOISE_TAGS or tag == "header") and is_noise(tag, token[4], article > 0)
        sounds = bool(token[4]) and not side and is_named_noise(tag, token[4])
        if tag not in BLOCKS and not side and not sounds:
            continue
        if tag in BLOCKS and stack:
            enders = CLOSED_BY_ITSELF.get(tag, {"p"})
            if stack[-1][0] in enders or stack[-1][0] == "p":
                close(len(stack) - 1)
        end_block()
        main = tag in ("article", "main") and not side and not sounds
        if main:
            if tag == "main" and not noise:
                cleared.update(named)
            inner.append(len(around))
            around.append(tuple(named))
        if sounds:
            count += 1
            named.append(count)
        stack.append((tag, side, main, sounds))
        noise += side
        article += main
        names = " ".join(sorted("".join(v) for n, *v in NAMES.findall(token[4]) if n.lower() == "class")) if token[4] else ""
        path.append(f"{tag}.{re.sub('[0-9]+', '0', names)}" if names else tag)
    end_block()
    if any(around):
        sizes = [0] * len(around)
        for _, _, line, names, number in found:
            if number >= 0 and names == around[number]:
                sizes[number] += len(line)
        longest = max(range(len(sizes)), key=sizes.__getitem__)
        if sizes[longest] > sum(len(line) for _, _, line, names, _ in found if cleared.issuperset(names)):
            cleared.update(around[longest])
    return [(path, article, line) for path, article, line, names, _ in found if cleared.issuperset(names)]


def outline(found: list[tuple[tuple[str, ...], bool, str]]) -> Element:
    """A page's blocks as a wrapper that covers just this page."""
    root = Element()
    for path, _, line in found:
        at = above = root
        for mark in path:
            above, at = at, at.inner.setdefault(mark, Element())
        if at.texts:  # it comes again, and so may all that came since
            since = list(above.inner)
            for mark in since[since.index(path[-1]):] if path else ():
                above.inner[mark].repeated = True
        at.see(1, xxhash.xxh64_intdigest(line.encode("utf-8", "replace")))
    return root


def is_template(wrapper: Element | None, path: tuple[str, ...]) -> bool:
    """Whether the host has the same text here on page after page."""
    for mark in path:
        wrapper = wrapper and wrapper.inner.get(mark)
    return bool(wrapper and wrapper.text is not None and wrapper.texts >= SEEN_OFTEN)


def varies(wrapper: Element) -> bool:
    todo = [wrapper]
    while todo:
        element = todo.pop()
        if element.texts and element.text is None:
            return True
        todo += element.inner.values()
    return False


def main_region(slots: list[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """Path of the innermost element around more than half of the open text; empty if that is the whole page."""
    sizes: dict[tuple[str, ...], int] = {}
    for path, line in slots:
        for depth in range(1, len(path)):
            sizes[path[:depth]] = sizes.get(path[:depth], 0) + len(line)
    half = sum(len(line) for _, line in slots) / 2
    region = max((path for path, size in sizes.items() if size > half), key=len, default=())
    return () if region and region[-1].partition(".")[0] in WHOLE else region


def main_text(page: str, wrapper: Element | None) -> str:
    """All text of the main region, which the wrapper's open slots tell.

    Where articles hold most of the text in slots, they are the region. Where
    they don't, they may be mere teasers; then all slots count, and with them
    whatever stands in the innermost element around most of their text, even
    if the host repeats it on every page. Without a wrapper, or if all text
    is the host's template, the page's own articles decide.
    """
    found = blocks(page)
    inside = [line for _, article, line in found if article]
    if wrapper is None:
        return " ".join(inside or [line for _, _, line in found])
    same = [is_template(wrapper, path) for path, _, _ in found]
    slots = [block for block, template in zip(found, same) if not template]
    if 2 * sum(len(line) for _, article, line in slots if article) > sum(len(line) for _, _, line in slots):
        return " ".join(inside)
    region = main_region([(path, line) for path, _, line in slots])
    kept = [line for (path, _, line), template in zip(found, same) if not template or region and path[:len(region)] == region]
    return " ".join(kept or inside)


def host_wrappers(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """(host, wrapper) over all pages. Each task aligns the pages it reads, then the tasks' wrappers are aligned in two steps."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Element] = {}
        for batch in batches:
            for name, page in zip(batch.column(0), batch.column(1)):
                new = outline(blocks(page.as_py()))
                if (wrapper := known.setdefault(name.as_py(), new)) is not new:
                    align(wrapper, new)
        yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array(map(pickle.dumps, known.values()), pa.binary())], ["host", "wrapper"])

    def join(table: pa.Table) -> pa.Table:
        first, *rest = map(pickle.loads, table["wrapper"].to_pylist())
        for other in rest:
            align(first, other)
        return pa.table({"host": table["host"][:1], "wrapper": pa.array([pickle.dumps(first)], pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        whole = join(table)
        return whole if varies(pickle.loads(whole["wrapper"][0].as_py())) else pa.table({"host": whole["host"], "wrapper": pa.array([None], pa.binary())})

    rows = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("page")).dropna()
    known = "host string, wrapper binary"
    parts = rows.mapInArrow(learn, known).groupBy("host", F.pmod(F.spark_partition_id(), F.lit(MERGED_GROUPS))).applyInArrow(join, known)
    return parts.groupBy("host").applyInArrow(finish, known)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row (id, url, text) per page: its main text, blocks joined by single spaces.

    Null or blank pages, and pages without any main text, give an empty text.
    Pages without a host are read without a wrapper. Repeated pages are
    returned each, and an empty table gives no rows.
    """
    shared_root(pages.sparkSession)
    wrappers = host_wrappers(pages, url_col, html_col).checkpoint()
    size = wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("page"), host(F.col(url_col)).alias("host"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, Element] = {}
        for pdf in batches:
            texts = []
            for page, packed in zip(pdf["page"], pdf["wrapper"]):
                if packed is not None and packed not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[packed] = pickle.loads(packed)
                texts.append(main_text(page or "", known.get(packed)))
            yield pd.DataFrame({"id": pdf["id"], "url": pdf["url"], "text": texts})

    joined = rows.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host", "left")
    return joined.select("id", "url", "page", "wrapper").mapInPandas(extract, rows.select("id", "url", F.col("page").alias("text")).schema)
