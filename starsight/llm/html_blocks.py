"""Leaf text blocks of web pages, with the elements that hold them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|title|textarea|select|svg)\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PART = re.compile(r"[a-z]+")
# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ENDS_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"))


class Block(NamedTuple):
    text: str
    tags: tuple[str, ...]  # from the outermost element to the block's own
    names: tuple[str, ...]  # words of their classes, ids and roles
    linked: int  # characters inside links


def blocks(page: str | None) -> list[Block]:
    """The text blocks of ``page`` in order: character references decoded, white space single, none empty.

    Text that is never shown (scripts, styles, comments, titles) is left out. Missing end tags are
    implied by the next block, as browsers do.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    linked = in_link = 0

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            names = tuple(name for _, some in open_tags for name in some)
            found.append(Block(text, tuple(tag for tag, _ in open_tags), names, min(linked, len(text))))
        held.clear()
        linked = 0

    for token in TOKENS.finditer(page or ""):
        text = token["text"]
        if text is not None:
            held.append(text)
            linked += len(text) if in_link else 0
            continue
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = 0 if token["close"] else 1
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCK_TAGS:
            end()
            in_link = 0
            if token["close"]:
                at = next((n for n in range(len(open_tags) - 1, -1, -1) if open_tags[n][0] == tag), None)
                if at is not None:
                    del open_tags[at:]
            else:
                if open_tags and open_tags[-1][0] in ENDS_ITSELF and (open_tags[-1][0] == tag or open_tags[-1][0] == "p"):
                    open_tags.pop()
                if tag != "hr":
                    named = " ".join("".join(m) for m in NAMED.findall(token["attributes"])) if token["attributes"] else ""
                    open_tags.append((tag, tuple(dict.fromkeys(PART.findall(named.lower())))))
    end()
    return found
