"""Text blocks of HTML pages, with what a labeller can know about each."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

import numpy as np

#: Elements whose text is not shown.
HIDDEN = frozenset("script style template noscript head title svg canvas iframe object".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can stand in a head. Any other one, and text, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: A start tag of these ends an open one of the same group.
_ENDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
#: Elements inside which a block end tag of the outer text is not looked for.
_SCOPES = frozenset("ul ol dl table select article section div main aside nav header footer form body blockquote".split())

#: What stands in a tag. A quote opens a value only right after its equals sign; a value without quotes ends at white space.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+)|[^>=]|=)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([A-Za-z][A-Za-z0-9:-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_WORD = re.compile(r"\w+")

PATH_SIZE, WORD_SIZE, OTHER_SIZE = 96, 16, 4
SIZE = PATH_SIZE + WORD_SIZE + OTHER_SIZE


class Block(NamedTuple):
    """A run of text: the tags around it with their names, the text, and the share of it in links."""

    path: tuple[str, ...]
    text: str
    links: float


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space as one space."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(tag in HIDDEN for tag, _ in stack):
            out.append(Block(tuple(name for tag, name in stack if tag not in INLINE), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def end_head() -> None:
        if stack and stack[-1][0] == "head":
            close()
            stack.pop()

    def add(text: str) -> None:
        nonlocal linked
        if text.strip():
            end_head()
        parts.append(text)
        if any(tag == "a" for tag, _ in stack):
            linked += len(text.strip())

    last = 0
    for match in _MARKUP.finditer(page):
        if match.start() > last:
            add(page[last : match.start()])
        last = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if not match[2] and tag not in IN_HEAD:
            end_head()
        if tag == "br":
            parts.append(" ")
        elif match[2]:
            if tag not in INLINE:
                close()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if tag in INLINE and stack[k][0] not in INLINE:
                    break
        elif tag in EMPTY:
            if tag not in INLINE:
                close()
        else:
            if tag not in INLINE:
                close()
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == "p" or _ENDS.get(stack[k][0], "") == _ENDS.get(tag, tag):
                        del stack[k:]
                        break
                    if stack[k][0] in _SCOPES:
                        break
            names = "".join(f" {a or b or c}" for a, b, c in _NAMES.findall(match[4])) if "=" in match[4] else ""
            stack.append((tag, tag + names))
    rest = page[last:]
    cut = rest.find("<")
    add(rest if cut < 0 or not re.match(r"</?[A-Za-z!]", rest[cut:]) else rest[:cut])
    close()
    return out


_paths: dict[tuple[str, ...], np.ndarray] = {}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and the words of their class, id and role; inner ones count more."""
    known = _paths.get(path)
    if known is None:
        known = np.zeros(PATH_SIZE, np.float32)
        for depth, name in enumerate(reversed(path)):
            for k, part in enumerate(_PART.findall(name)):
                known[zlib.crc32(f"{'<' if k == 0 else ''}{part.lower()}".encode()) % PATH_SIZE] += 1 / (1 + 0.3 * depth)
        if len(_paths) > 20_000:
            _paths.clear()
        _paths[path] = known
    return known


def features(found: list[Block]) -> np.ndarray:
    """One row for each block: its tag path, its words, and its size, links and signs."""
    out = np.zeros((len(found), SIZE), np.float32)
    for row, block in zip(out, found, strict=True):
        row[:PATH_SIZE] = _path_vector(block.path)
        listed = _WORD.findall(block.text.lower())
        if listed:
            places = np.fromiter((zlib.crc32(w.encode()) for w in set(listed)), np.int64)
            row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(places % WORD_SIZE, minlength=WORD_SIZE) / len(places)
        ends = block.text[-1] in ".!?:;\"»”"
        row[-OTHER_SIZE:] = np.log1p(len(listed)) / 4, block.links, ends, len(found) / (len(found) + 20)
    return out
