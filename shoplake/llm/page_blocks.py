"""The block structure of web pages: which elements enclose which runs of text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements that break the text into blocks.
BLOCKS = frozenset(
    """html body article main section div nav header footer aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd
    table thead tbody tfoot tr td th blockquote pre figure figcaption address details summary dialog hr""".split()
)
#: Elements whose content isn't text of the page.
RAW = frozenset("script style template noscript title textarea select option button iframe svg math object head".split())
#: An element of these ends an open one of the listed kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


@dataclass
class Element:
    tag: str
    names: str
    parent: int
    depth: int
    place: int  # among its siblings
    children: list[int] = field(default_factory=list)
    runs: list[int] = field(default_factory=list)


@dataclass
class Page:
    """``elements`` in page order, the first encloses all; ``runs``: (text, characters in links)."""

    elements: list[Element]
    runs: list[tuple[str, int]]


def parse(html: str) -> Page:
    """Read a page as browsers do in the cases that matter here: end tags can be
    missing or lack a start, and scripts, styles and comments are no text."""
    elements = [Element("html", "", -1, 0, 0)]
    runs: list[tuple[str, int]] = []
    stack, parts, linked, in_link = [0], [], 0, False

    def flush() -> None:
        nonlocal linked, in_link
        text = " ".join("".join(parts).split())
        if text:
            elements[stack[-1]].runs.append(len(runs))
            runs.append((text, min(linked, len(text))))
        parts.clear()
        linked, in_link = 0, False

    def close(tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` encloses the place more closely."""
        for i in range(len(stack) - 1, 0, -1):
            tag = elements[stack[i]].tag
            if tag in tags:
                del stack[i:]
                return
            if tag in within:
                return

    at = 0
    while at < len(html):
        markup = _MARKUP.search(html, at)
        text = html[at : markup.start() if markup else len(html)]
        if text:
            text = unescape(text)
            parts.append(text)
            linked += len(text) if in_link else 0
        if not markup:
            break
        at = markup.end()
        if markup[2] is None:
            continue
        tag, ends = markup[2].lower(), bool(markup[1])
        if tag in RAW and not ends and not markup[0].endswith("/>"):
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                break
        elif tag == "a":
            in_link = not ends
        elif tag in ("br", "img"):
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if ends:
                close((tag,), ())
                continue
            close(("p",), tuple(BLOCKS - {"p"}))
            if tag in ENDS:
                close(ENDS[tag], ("ul", "ol", "dl", "table", "div", "section"))
            if tag in ("html", "body", "hr"):
                continue
            names = " ".join("".join(m) for m in _NAMES.findall(markup[3])).lower()
            parent = elements[stack[-1]]
            elements.append(Element(tag, names, stack[-1], parent.depth + 1, len(parent.children)))
            parent.children.append(len(elements) - 1)
            stack.append(len(elements) - 1)
    flush()
    return Page(elements, runs)
