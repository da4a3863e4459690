"""The text blocks of a web page, and their features for the block labeller."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

# The attributes of a tag. As in browsers, a quote only opens a value right after an equals sign.
ATTRS = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){ATTRS}(?<=/)>"  # an icon without content
    rf"|<(?P<raw>script|style|title|noscript|template|textarea|svg|iframe)(?=[\s/>]){ATTRS}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attrs>{ATTRS})>"
    r"|<[!?/][^>]*>"
    r"|<[!?/a-z][^<>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Tags inside a line of text; every other tag starts or ends a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SELF_CLOSING |= {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
    "section table ul".split()
)

PATH_SIZE, WORD_SIZE, OTHER_SIZE = 256, 32, 4
FEATURES = PATH_SIZE + WORD_SIZE + OTHER_SIZE


class Element:
    """An open element. It knows its parent and the feature columns of all names on its path.

    Elements that add no new column share their parent's set, so deep nesting costs no memory.
    """

    __slots__ = ("tag", "names", "parent", "columns")

    def __init__(self, tag: str, names: tuple[str, ...], parent: Element | None):
        self.tag, self.names, self.parent = tag, names, parent
        above, own = parent.columns if parent else frozenset(), name_columns(names)
        self.columns = above if own <= above else above | own


@dataclass
class Block:
    """A run of text between block tags: the element that holds it, and how much of it is links."""

    element: Element | None
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""

    @property
    def path(self) -> tuple[str, ...]:
        """The element names from the root to the block."""
        names, element = [], self.element
        while element:
            names.append(element.names)
            element = element.parent
        return tuple(name for own in reversed(names) for name in own)


@lru_cache(maxsize=50_000)
def name_columns(names: tuple[str, ...]) -> frozenset[int]:
    """The feature columns of element names."""
    return frozenset(zlib.crc32(name.encode()) % PATH_SIZE for name in names if name not in ("html", "body"))


def element_names(tag: str, attrs: str) -> tuple[str, ...]:
    """A tag with the words of its class, id and role."""
    found = [value for match in NAMED.findall(attrs) for value in match if value] if attrs else []
    return (tag, *(f".{word.lower()}" for value in found for word in NAME_WORD.findall(value)))


def page_blocks(page: str | None) -> list[Block]:
    """All non-empty text blocks of a page, in page order, with one space for each run of white space."""
    page = page or ""
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    blocks, current, links, at = [], Block(None), 0, 0

    def add(text: str) -> None:
        if text:
            current.parts.append(text)
            if links:
                current.link_chars += len(text)

    def cut() -> None:
        nonlocal current
        if current.parts:
            blocks.append(current)
        current = Block(stack[-1] if stack else None)

    def leave() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if token["close"] else 1
        if tag in INLINE:
            continue
        if token["close"]:
            if opened[tag]:
                while leave() != tag:
                    pass
        elif tag not in VOID:
            ended = SELF_CLOSING.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
            if stack and stack[-1].tag in ended:
                leave()
            stack.append(Element(tag, element_names(tag, token["attrs"]), stack[-1] if stack else None))
            opened[tag] += 1
        cut()
    add(page[at:])
    cut()
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [block for block in blocks if block.text]


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path names, hashed words, and length, link share and punctuation."""
    rows = np.zeros((len(blocks), FEATURES), dtype=np.float32)
    for row, block in zip(rows, blocks, strict=True):
        if block.element:
            row[list(block.element.columns)] = 1
        words = block.text.lower().split(" ")
        counts = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / len(words)
        size = len(block.text)
        marks = block.text.count(".") + block.text.count(",")
        row[-OTHER_SIZE:] = (np.log1p(size) / 8, min(1, block.link_chars / size), min(1, 10 * marks / size), 1)
    return rows
