"""Extract the main text of web pages: boosted trees judge elements, a tree-wide choice keeps them consistent.

For each block element, boosted trees estimate from its text, links, names,
depth and siblings how likely it holds main text. An element can only be kept if
all that enclose it are, so the likeliest consistent choice for the whole page is
found from the leaves up: an element is worth what it and its best children are
worth when kept, or what all of them are worth when dropped.

The trees learn from made pages whose parts are known. These vary in markup,
names, order and amount of text; their words are random, so that no language is
preferred.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.boosted_trees import BoostedTrees, fit
from shoplake.llm.page_blocks import Page, parse
from shoplake.llm.texts import map_texts

TRAINING_PAGES = 500

#: Words in an element's names that tell what it holds.
NAMES = {
    "main": "article content main post entry story body text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination tabs toc skip",
    "header": "header masthead banner topbar logo branding",
    "footer": "footer copyright legal colophon imprint",
    "sidebar": "sidebar aside widget rail related recommended trending popular more",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay subscribe newsletter paywall",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner-ad adsense",
    "comments": "comment comments reply replies disqus discussion respond reviews",
    "form": "form search login signup contact share social",
}
_NAMED = {word: i for i, words in enumerate(NAMES.values()) for word in words.split()}
_WORDS = re.compile(r"[a-z]+")
TAGS = [("article", "main"), ("nav",), ("header",), ("footer",), ("aside",), ("form", "fieldset", "dialog"), ("p", "blockquote", "pre"),
        ("li", "ul", "ol", "dl", "dt", "dd"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("div", "section"), ("table", "tr", "td", "th")]
TAGS = [frozenset(group) for group in TAGS]


def features(page: Page) -> np.ndarray:
    """A row for each element: subtree density, links, names, depth, place and siblings."""
    n = len(page.elements)
    chars, linked, tags, ends, runs = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n), np.zeros(n)
    for i in range(n - 1, -1, -1):
        element = page.elements[i]
        for run in element.runs:
            text, in_links = page.runs[run]
            chars[i] += len(text)
            linked[i] += in_links
            ends[i] += text.count(".") + text.count(",")
            runs[i] += 1
        if i:
            for total in (chars, linked, tags, ends, runs):
                total[element.parent] += total[i]
    rows = np.zeros((n, 12 + len(TAGS) + 2 * len(NAMES)))
    rows[:, 0] = np.log1p(chars)
    rows[:, 1] = linked / np.maximum(chars, 1)
    rows[:, 2] = chars / max(chars[0], 1)
    rows[:, 3] = chars / tags
    rows[:, 4] = 100 * ends / np.maximum(chars, 1)
    rows[:, 5] = chars / np.maximum(runs, 1)
    first_name = 12 + len(TAGS)
    for i, element in enumerate(page.elements):
        siblings = page.elements[element.parent].children if i else [0]
        rows[i, 6:12] = element.depth, len(element.children), len(siblings), element.place, len(siblings) - element.place, chars[i] / max(chars[element.parent], 1)
        for k, group in enumerate(TAGS):
            rows[i, 12 + k] = element.tag in group
        for word in _WORDS.findall(element.names):
            if word in _NAMED:
                rows[i, first_name + _NAMED[word]] = 1
        if i:
            # What encloses an element says as much about it as its own names.
            above = rows[element.parent, first_name:]
            rows[i, first_name + len(NAMES) :] = np.maximum(above[: len(NAMES)], above[len(NAMES) :])
    return rows


def keep_elements(page: Page, log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice in which every kept element lies in kept elements only."""
    yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    kept, dropped = yes.copy(), no.copy()
    for i in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[i].parent
        kept[parent] += max(kept[i], dropped[i])
        dropped[parent] += dropped[i]
    keep = [bool(kept[0] >= dropped[0])]
    for i, element in enumerate(page.elements[1:], 1):
        keep.append(keep[element.parent] and bool(kept[i] >= dropped[i]))
    return keep


def main_text(html: str, model: BoostedTrees) -> str:
    """The kept blocks in page order, with an empty line between them."""
    page = parse(html)
    if not page.runs:
        return ""
    keep = keep_elements(page, model.log_odds(features(page)))
    runs = sorted(run for element, kept in zip(page.elements, keep) if kept for run in element.runs)
    return "\n\n".join(page.runs[run][0] for run in runs)


#: The mark by which the runs of main text are known in made pages.
_MARK = "⁂"


class _PageMaker:
    """Makes pages of known parts."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, least: int, most: int, mark: str = "") -> str:
        rng = self.rng
        words = ["".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(1, 11))) + rng.choices(["", ",", "."], [12, 1, 1])[0] for _ in range(rng.randint(least, most))]
        return mark + " ".join(words).capitalize() + rng.choice([".", ".", ""])

    def part(self, tag: str, kind: str, content: str) -> str:
        rng = self.rng
        name = rng.choice(NAMES[kind].split())
        if rng.random() < 0.6:
            return f"<{tag}>{content}</{tag}>" if rng.random() < 0.6 else f'<{tag} class="{name}">{content}</{tag}>'
        attribute = rng.choice(["class", "id", "class"])
        return f'<{rng.choice(["div", "div", "section"])} {attribute}="{name}{rng.choice(["", "-wrap", " box", "_1"])}">{content}</div>'

    def named(self, kind: str, content: str) -> str:
        name = self.rng.choice(NAMES[kind].split())
        tag = self.rng.choice(["div", "div", "section", "aside"])
        return f'<{tag} {self.rng.choice(["class", "id"])}="{name}{self.rng.choice(["", "-box", " wide"])}">{content}</{tag}>'

    def links(self) -> str:
        items = [f'<li><a href="/x">{self.words(1, 5)}</a></li>' for _ in range(self.rng.randint(2, 9))]
        return f"<ul>{''.join(items)}</ul>" if self.rng.random() < 0.8 else " ".join(items).replace("li>", "span>")

    def prose(self, most: int) -> str:
        return "".join(f"<p>{self.words(3, 40)}</p>" for _ in range(self.rng.randint(1, most))) if self.rng.random() < 0.7 else self.words(2, 30)

    def main(self) -> str:
        rng = self.rng
        blocks = [f"<h1>{self.words(2, 14, _MARK)}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.choice([1, 1, 2, 4, 8, 16])):
            kind = rng.random()
            if kind < 0.75:
                blocks.append(f"<p>{rng.choice(['', '<b>'])}{self.words(1, rng.choice([4, 30, 120]), _MARK)}{rng.choice(['</p>', '</p>', '<br>'])}")
            elif kind < 0.83:
                blocks.append(f"<h2>{self.words(1, 8, _MARK)}</h2>")
            elif kind < 0.9:
                blocks.append("<ul>" + "".join(f"<li>{self.words(2, 20, _MARK)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.94:
                blocks.append(f"<blockquote>{self.words(4, 40, _MARK)}</blockquote>")
            elif kind < 0.97:
                blocks.append("<table><tr>" + "".join(f"<td>{self.words(1, 4, _MARK)}</td>" for _ in range(3)) + "</tr></table>")
            else:
                blocks.append(self.named(rng.choice(["advert", "form", "notice", "sidebar"]), self.prose(1)))
        content = "".join(blocks)
        style = rng.random()
        if style < 0.6:
            return f"<article>{content}</article>"
        if style < 0.75:
            return f"<main>{content}</main>"
        return f'<div class="{rng.choice(NAMES["main"].split())}{rng.choice(["", "-body", " clear"])}">{content}</div>'

    def page(self) -> str:
        rng = self.rng
        before = [
            (0.7, lambda: self.part("nav", "menu", self.links())),
            (0.5, lambda: self.part("header", "header", self.words(1, 8) + (self.links() if rng.random() < 0.5 else ""))),
            (0.5, lambda: self.named("advert", self.prose(1))),
            (0.3, lambda: self.named("notice", self.prose(2))),
            (0.2, lambda: f"<form>{self.words(1, 5)}<input></form>"),
        ]
        after = [
            (0.4, lambda: self.part("aside", "sidebar", self.links() if rng.random() < 0.6 else self.prose(3))),
            (0.4, lambda: self.named("comments", "".join(self.named("comments", self.prose(2)) for _ in range(rng.randint(1, 5))))),
            (0.3, lambda: self.named("form", self.words(1, 12))),
            (0.3, lambda: self.named("notice", self.prose(2))),
            (0.3, lambda: self.named("advert", self.prose(1))),
            (0.8, lambda: self.part("footer", "footer", self.words(3, 25) + (self.links() if rng.random() < 0.3 else ""))),
        ]
        rng.shuffle(before)
        parts = [make() for chance, make in before if rng.random() < chance]
        inner = self.main() + "".join(make() for chance, make in after[:-1] if rng.random() < chance)
        inner = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{inner}</div>' if rng.random() < 0.4 else inner
        return "<html><body>" + "".join(parts) + inner + (after[-1][1]() if rng.random() < after[-1][0] else "") + "</body></html>"


def made_page(seed: int) -> tuple[Page, np.ndarray]:
    """A made page and, for each of its elements, whether it holds main text."""
    page = parse(_PageMaker(seed).page())
    holds = np.zeros(len(page.elements))
    for i in range(len(page.elements) - 1, -1, -1):
        element = page.elements[i]
        holds[i] = max(holds[i], any(page.runs[r][0].startswith(_MARK) for r in element.runs))
        if i:
            holds[element.parent] = max(holds[element.parent], holds[i])
    page.runs = [(text.removeprefix(_MARK), linked) for text, linked in page.runs]
    return page, holds


@lru_cache(maxsize=1)
def page_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """The trees, trained once in each process that asks for them."""
    made = [made_page(seed) for seed in range(pages)]
    return fit(np.concatenate([features(page) for page, _ in made]), np.concatenate([holds for _, holds in made]))


def extract_main_text(table: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The ``keep`` columns and ``text`` of every page: its main text, empty if it has none.

    A null page counts as empty. Repeated rows each keep their row.
    """
    model = page_model()

    def make() -> Callable[[str], tuple]:
        return lambda content: (main_text(content, model),)

    return map_texts(table, keep, html, T.StructType([T.StructField("text", T.StringType())]), make)
