"""Leaf text blocks of an HTML page with the tags and names around them.

A block is the text between two boundaries of block elements; inline markup and line breaks inside it
are white space or nothing. Unclosed elements are closed as browsers do for paragraphs, list items and
table parts. Scripts, styles, comments and other content that is never shown give no text."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_HIDDEN = "script|style|noscript|template|textarea|title|iframe|svg|select|object"
# The rest of a tag, with ">" and "<" only inside quotes; a quote may also stay open. Nothing is read twice, so
# broken markup takes no longer than any other.
_REST = r"(?:(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^<>]*+>)"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^<>]*+(?<=/)>|<(?P<hidden>{_HIDDEN})(?=[\s/>]){_REST}.*?(?:</(?P=hidden)\s*+>|\Z)|<[!?][^<>]*+>"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<rest>{_REST})", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"([a-z])([A-Z])")
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_EMPTY = frozenset(("hr",))


class Block(NamedTuple):
    text: str
    linked: int
    context: frozenset[str]


def _context(tag: str, rest: str) -> frozenset[str]:
    names = {tag}
    # Names on the page as a whole tell of its layout, not of a block.
    if rest and tag not in ("html", "body"):
        for found in _NAMES.findall(rest):
            value = _CAMEL.sub(r"\1-\2", "".join(found))
            names.update("." + part for part in _NAME_PARTS.findall(value.lower()))
    return frozenset(names)


def blocks(html: str) -> list[Block]:
    """The blocks of a page in page order, each with its text (character references decoded, white space
    as single spaces), the characters of it inside links, and all tags and names it stands in."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, link_from, end = 0, -1, 0

    def close_block() -> None:
        nonlocal linked, link_from
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                if link_from >= 0:
                    linked += sum(map(len, parts[link_from:]))
                found.append(Block(text, linked, stack[-1][1]))
            parts.clear()
        linked, link_from = 0, 0 if link_from >= 0 else -1

    for match in _MARKUP.finditer(html):
        start = match.start()
        if start > end:
            parts.append(html[end:start])
        end = match.end()
        tag = match["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            close_block()
            if match["close"]:
                while opened[tag]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == tag:
                        break
                continue
            closes = _CLOSED_BY.get(tag, ())
            while stack[-1][0] == "p" or stack[-1][0] in closes:
                opened[stack.pop()[0]] -= 1
            if tag not in _EMPTY:
                stack.append((tag, stack[-1][1] | _context(tag, match["rest"])))
                opened[tag] += 1
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            if match["close"]:
                if link_from >= 0:
                    linked += sum(map(len, parts[link_from:]))
                link_from = -1
            else:
                link_from = len(parts)
    parts.append(html[end:])
    close_block()
    return found
