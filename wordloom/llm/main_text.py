"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree of blocks is aligned with that of
another page of its host by simple tree matching; a block that nearly always holds the
same text is template, a slot whose text varies is content.  Every page takes part, so a
host of three pages has a template too.  What elements and class names say outright
(menus, footers, adverts, forms, comments) is left out from the start, and inside an
article only very firm evidence removes a block.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordloom.llm.batches import map_texts
from wordloom.session import materialize

ENTRY = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|svg|iframe|title|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*+>|<(?=[a-zA-Z/!?])[^<]*\Z""",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ASIDE = frozenset("head nav footer aside form menu button".split())
ASIDE_NAMES = re.compile(
    r"(?i)\b(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|"
    r"menu|nav\w*|newsletter|notices?|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
MAIN = frozenset(("article", "main"))
WHOLE = MAIN | {"html", "body"}  # their class names tell of the page, not of a part to leave out
WORD = re.compile(r"\w")
SURE_SHARE = 0.9  # of the alignments of a template block, those that find the same text
SURE_PAGES, SURE_PAGES_IN_ARTICLE = 2, 8
GROUP_PAGES = 500  # pages of a host that one task puts in order
TABLE_CELLS = 1_000_000
KNOWN_SIZES = 200_000
BROADCAST_BYTES = 32_000_000
TAGS = {tag: i for i, tag in enumerate(("#root", "#text", *sorted(BLOCKS)))}
PACKED = np.dtype([("above", "i4"), ("tag", "i1"), ("main", "?"), ("text", "i8")])


class Block:
    """An element with its child blocks, or, with tag #text, a piece of text."""

    __slots__ = ("tag", "children", "text", "aside", "main", "links", "named", "within", "shape", "whole", "size")

    def __init__(self, tag: str, aside: bool, main: bool, text: str | int = "", links: int = 0) -> None:
        self.tag, self.aside, self.main, self.text = tag, aside, main, text
        self.links = links  # of a text that consists of links
        self.named = self.within = False  # has a telling name, or stands in a block that has one
        self.children: list[Block] = []

    def down(self) -> list[Block]:
        """This block and all below it, each after the block that holds it."""
        found, stack = [], [self]
        while stack:
            found.append(block := stack.pop())
            stack += reversed(block.children)
        return found

    def texts(self) -> Iterator[Block]:
        return (block for block in self.down() if block.tag == "#text")


def _leave_out_named(root: Block, heart: list[Block]) -> None:
    """Set aside what stands in blocks with telling names, other than those in `heart`."""
    for block in heart:
        block.named = False
    for block in root.down():
        block.aside |= block.named
        for child in block.children:
            child.aside |= block.aside


def parse(page: str | None) -> Block:
    """The tree of blocks of a page; text inside a block has single spaces and no markup."""
    root = Block("#root", False, False)
    stack, opened, parts, at = [root], Counter(), [], 0
    in_link = linked = plain = False
    links = 0
    page = page or ""
    # For article and main: the named blocks around the first, and whether any has none.
    any_named, around, free = False, {}, set()

    def flush() -> None:
        nonlocal linked, plain, links
        text = " ".join("".join(parts).split())
        if text:
            top = stack[-1]
            top.children.append(Block("#text", top.aside, top.main, text, max(links, 1) if linked and not plain else 0))
        parts.clear()
        linked, plain, links = False, False, 0

    def take(raw: str) -> None:
        nonlocal linked, plain
        if raw:
            parts.append(html.unescape(raw) if "&" in raw else raw)
            if in_link:
                linked = True
            elif not plain:
                plain = WORD.search(raw) is not None

    for found in ENTRY.finditer(page):
        take(page[at : found.start()])
        at = found.end()
        if found[3] is None:
            continue
        tag, closing = found[3].lower(), bool(found[2])
        if tag == "a":
            in_link = not closing
            links += in_link
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if closing:
                while opened[tag]:
                    last = stack.pop().tag
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if stack[-1].tag == "p" or (stack[-1].tag == tag and tag in ("li", "dd", "dt", "tr", "td", "th")):
                opened[stack.pop().tag] -= 1
            top = stack[-1]
            apart = top.aside or tag in ASIDE or (tag == "header" and not top.main)
            block = Block(tag, apart, top.main or tag in MAIN)
            # An article inside another is a comment or the like.
            if found[4] and (tag not in WHOLE or (tag == "article" and opened[tag])):
                block.named = bool(ASIDE_NAMES.search(found[4]))
                any_named |= block.named
            block.within = top.within or block.named
            if tag in MAIN and not apart:
                if not block.within:
                    free.add(tag)
                elif tag not in around:
                    around[tag] = [b for b in (*stack, block) if b.named]
            top.children.append(block)
            if tag != "hr":
                stack.append(block)
                opened[tag] += 1
    take(page[at:])
    flush()
    if any_named:
        # If no article is free, the blocks around the first hold the page's content, whatever they are called.
        kind = "article" if "article" in free or "article" in around else "main"
        _leave_out_named(root, [] if kind in free else around.get(kind, []))
    return root


def outlined(root: Block) -> Block:
    """The same tree, with the hash of each block's structure and of its whole content, and its number of blocks."""
    for block in reversed(root.down()):
        block.shape = hash((block.tag, *[child.shape for child in block.children]))
        block.whole = hash((block.tag, block.text, *[child.whole for child in block.children]))
        block.size = 1 + sum(child.size for child in block.children)
    return root


class _Siblings:
    """Two lists of sibling blocks, to be aligned in order so that most blocks below them match.

    Among alignments that match as many blocks, those with more equal siblings win.
    """

    def __init__(self, ones: list[Block], others: list[Block], sizes: dict[tuple[int, int], int]) -> None:
        self.ones, self.sizes = ones, sizes
        self.scale = min(len(ones), len(others)) + 1
        self.shapes, self.which = np.unique(np.array([b.shape for b in others], dtype=np.int64), return_inverse=True)
        self.wholes = np.array([b.whole for b in others], dtype=np.int64)
        self.by_shape: dict[int, np.ndarray] = {}

    def weights(self, i: int, start: int, end: int) -> np.ndarray:
        one = self.ones[i]
        if one.shape not in self.by_shape:
            self.by_shape[one.shape] = np.array([self.sizes[one.shape, s] for s in self.shapes.tolist()], dtype=np.int64) * self.scale
        return self.by_shape[one.shape][self.which[start:end]] + (self.wholes[start:end] == one.whole)

    def rows(self, order: range, start: int, end: int, back: bool = False) -> Iterator[np.ndarray]:
        """The best totals of the siblings in `order` with each prefix (or suffix) of the others."""
        above = np.zeros(end - start + 1, dtype=np.int64)
        for i in order:
            weights = self.weights(i, start, end)
            row = above.copy()
            np.maximum(row[1:], above[:-1] + (weights[::-1] if back else weights), out=row[1:])
            above = np.maximum.accumulate(row)
            yield above

    def best(self) -> int:
        """How many blocks match."""
        for row in self.rows(range(len(self.ones)), 0, len(self.wholes)):
            last = row
        return int(last[-1]) // self.scale

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Positions of aligned siblings.  Large tables are halved, so few rows are in memory."""
        todo = [(0, len(self.ones), 0, len(self.wholes))]
        while todo:
            top, bottom, start, end = todo.pop()
            if top == bottom or start == end:
                continue
            if bottom - top > 1 and (bottom - top) * (end - start) > TABLE_CELLS:
                middle = (top + bottom) // 2
                for before in self.rows(range(top, middle), start, end):
                    pass
                for after in self.rows(range(bottom - 1, middle - 1, -1), start, end, back=True):
                    pass
                cut = start + int((before + after[::-1]).argmax())
                todo += [(top, middle, start, cut), (middle, bottom, cut, end)]
                continue
            table = [np.zeros(end - start + 1, dtype=np.int64), *self.rows(range(top, bottom), start, end)]
            i, j = bottom - top, end - start
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield top + i, start + j


def _measure(ones: list[Block], others: list[Block], sizes: dict[tuple[int, int], int]) -> None:
    """Fill `sizes` with the number of matching blocks for every two structures of `ones` and `others`."""
    kinds = lambda blocks: {b.shape: b for b in blocks}.values()
    missing = lambda ones, others: [(a, b) for a in kinds(ones) for b in kinds(others) if (a.shape, b.shape) not in sizes]
    todo = missing(ones, others)
    while todo:
        a, b = todo[-1]
        if (a.shape, b.shape) in sizes:
            todo.pop()
            continue
        if a.tag != b.tag:
            size = 0
        elif a.shape == b.shape:
            size = a.size
        elif not a.children or not b.children:
            size = 1
        elif below := missing(a.children, b.children):
            todo += below
            continue
        else:
            size = 1 + _Siblings(a.children, b.children, sizes).best()
        sizes[a.shape, b.shape] = size
        todo.pop()


def match(one: Block, other: Block, sizes: dict[tuple[int, int], int] | None = None) -> list[tuple[Block, Block]]:
    """Pairs of text blocks aligned by simple tree matching: order and ancestry are kept.

    Both trees are `outlined`.  `sizes` remembers how well structures match and can be
    shared by many calls.
    """
    sizes = {} if sizes is None else sizes
    pairs, todo = [], [(one, other)]
    while todo:
        a, b = todo.pop()
        if a.tag == "#text":
            pairs.append((a, b))
            continue
        ones, others = a.children, b.children
        if [x.shape for x in ones] == [y.shape for y in others]:
            todo += zip(ones, others)
            continue
        # Equal siblings at both ends belong together; only what is between them is compared.
        short, start, end = min(len(ones), len(others)), 0, 0
        while start < short and ones[start].whole == others[start].whole:
            start += 1
        while end < short - start and ones[-1 - end].whole == others[-1 - end].whole:
            end += 1
        todo += zip(ones[:start], others[:start])
        todo += zip(ones[len(ones) - end :], others[len(others) - end :])
        ones, others = ones[start : len(ones) - end], others[start : len(others) - end]
        if len(ones) == len(others) == 1:
            todo += [(ones[0], others[0])] if ones[0].tag == others[0].tag else []
        elif ones and others:
            _measure(ones, others, sizes)
            todo += [(ones[i], others[j]) for i, j in _Siblings(ones, others, sizes).pairs()]
    return pairs


def _without_menus(root: Block) -> list[Block]:
    """The texts of a page, without those in blocks that hold several links and nothing else."""
    links = {}
    for block in reversed(root.down()):
        below = [links[id(child)] for child in block.children] or [block.links]
        links[id(block)] = sum(below) if all(below) else 0
    found, stack = [], [root]
    while stack:
        block = stack.pop()
        if links[id(block)] < 2:
            if block.tag == "#text":
                found.append(block)
            stack += reversed(block.children)
    return found


def text_key(text: str) -> int:
    """A hash of a text that fits a long column."""
    return xxh64_intdigest(text) - (1 << 63)


def content(root: Block, template: frozenset[int] = frozenset(), in_article: frozenset[int] = frozenset()) -> str:
    """The content blocks of a page in order, two line feeds between them.

    `template` has the keys of texts to leave out, and `in_article` those to leave out of
    an article or main element as well.
    """
    blocks = [b for b in root.texts() if b.main and not b.aside]
    if blocks:
        template = in_article
    else:
        blocks = [b for b in _without_menus(root) if not b.aside]
    return "\n\n".join(b.text for b in blocks if not template or text_key(b.text) not in template)


def _small(table: DataFrame, size: str) -> DataFrame:
    """Broadcast a stored table whose measured size allows it; others are joined by a shuffle."""
    total = table.agg(F.sum(F.expr(size))).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def pack(root: Block) -> bytes:
    """The blocks of a page that are not left out from the start, with keys in place of texts."""
    rows, todo = [], [(root, 0)]
    while todo:
        block, above = todo.pop()
        todo += [(child, len(rows)) for child in reversed(block.children) if not child.aside]
        rows.append((above, TAGS[block.tag], block.main, text_key(block.text) if block.text else 0))
    return np.array(rows, PACKED).tobytes()


def unpack(packed: bytes) -> Block:
    """The outlined tree that `pack` wrote; the `text` of its blocks is a key."""
    tags, blocks = list(TAGS), []
    for above, tag, main, key in np.frombuffer(packed, PACKED).tolist():
        block = Block(tags[tag], False, main, key)
        if blocks:
            blocks[above].children.append(block)
        blocks.append(block)
    return outlined(blocks[0])


def host_templates(pages: DataFrame) -> DataFrame:
    """Keys of the texts that are template, for each `host` of `pages` (`host`, `html`).

    The pages of a host are put in an order that says nothing about them, and each is
    aligned with the one before it.  A text is template if nine of ten alignments of its
    block find it unchanged, and two at least; `in_article` has those that eight or more
    found unchanged.  Copies say nothing about a template: two pages are not compared if
    no slot varies between them, or if most blocks of their articles are the same.
    """
    # A host with many pages is cut into groups, so that no task gets it whole.
    large = pages.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups")).where("groups > 1")
    large = materialize(large, "large-hosts")
    order = F.xxhash64("html")
    grouped = pages.join(_small(large, "length(host) + 8"), "host", "left").select(
        "host", F.pmod(order, F.coalesce("groups", F.lit(1))).alias("group"), F.xxhash64("html", F.lit(1)).alias("order"), "html"
    )

    def packed(piece: pa.RecordBatch) -> pa.RecordBatch:
        trees = pa.array([pack(parse(page)) for page in piece.column(3).to_pylist()], pa.binary())
        return pa.RecordBatch.from_arrays([*piece.columns[:3], trees], names=["host", "group", "order", "tree"])

    # Only the packed trees are shuffled, not the pages.
    trees = map_texts(grouped, packed, "host string, group long, order long, tree binary", "html")
    trees = trees.repartition("host", "group").sortWithinPartitions("host", "group", "order")
    names = ["host", "key", "seen", "same"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, tree, sizes = None, None, {}
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_PAGES):
                rows = []
                for host, group, _, page in zip(*(column.to_pylist() for column in batch.slice(start, GROUP_PAGES).columns)):
                    last, tree = tree, unpack(page)
                    if before == (host, group):
                        rows += ((host, *row) for row in _evidence(last, tree, sizes))
                    before = host, group
                    if len(sizes) > KNOWN_SIZES:
                        sizes.clear()
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    counts = trees.mapInArrow(aligned, "host string, key long, seen long, same long").groupBy("host", "key").agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"))
    sure = counts.where(f"same >= {SURE_PAGES} and same >= {SURE_SHARE} * seen")
    in_article = F.collect_list(F.when(F.col("same") >= SURE_PAGES_IN_ARTICLE, F.col("key")))
    return materialize(sure.groupBy("host").agg(F.collect_list("key").alias("template"), in_article.alias("in_article")), "host-templates")


def _evidence(one: Block, other: Block, sizes: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, int]]:
    """Text keys of the aligned blocks of two unpacked pages, how often each was seen, and how often unchanged."""
    pairs = match(one, other, sizes)
    hearts = [(a, b) for a, b in pairs if a.main]
    pairs = hearts or pairs
    same = sum(a.text == b.text for a, b in pairs)
    if same == len(pairs) or (hearts and 2 * same > len(pairs)):
        return
    for a, b in pairs:
        if a.text == b.text:
            yield a.text, 1, 1
        else:
            yield a.text, 1, 0
            yield b.text, 1, 0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (`page_id`, `url`, `html`): `page_id`, `url` and `text`.

    A null or empty html gives an empty text.  A page without a url is read without a
    template.  Repeated rows give repeated results; other columns are not read.
    """
    host = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(host).alias("host"))
    templates = host_templates(pages.where("host != '' and html != ''").select("host", "html"))

    def extracted(piece: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(piece.column(i).to_pylist() for i in (2, 3, 4)))
        texts = [content(parse(page), frozenset(template or ()), frozenset(in_article or ())) for page, template, in_article in rows]
        return pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    joined = pages.join(_small(templates, "8 * size(template) + 8 * size(in_article)"), "host", "left").select("page_id", "url", "html", "template", "in_article")
    kinds = dict(pages.dtypes)
    return map_texts(joined, extracted, f"page_id {kinds['page_id']}, url string, text string", "html")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(spark.read.parquet(os.path.join(folder, "pages.parquet")))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
