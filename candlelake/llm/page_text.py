"""Main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Every element of a page gets the probability that it holds main text, from its
tag, attribute words, depth, siblings and the density of text and links below it.
Decoding picks the likeliest choice for the whole tree in which nothing is kept
below an element that is dropped. The trees learn from pages composed of labelled parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style noscript template head title svg iframe object select textarea button".split())
INLINE = set("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time u var wbr".split())
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
CLOSES_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TAGS = ("article", "main", "section", "div", "p", "h1", "h2", "ul", "li", "table", "blockquote", "nav", "header", "footer", "aside", "form", "a")

# Words in class, id and role attributes, by the part of a page that they name.
PARTS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination tabs toc",
    "edge": "banner bottom contentinfo footer header masthead top",
    "side": "aside complementary related recommended sidebar widget popular",
    "advert": "ad ads advert advertisement promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice notification popup",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment comments discussion disqus replies reply respond responses",
    "share": "author byline share sharing social tags meta",
}
PART_OF = {word: part for part, (_, words) in enumerate(PARTS.items()) for word in words.split()}


@dataclass(eq=False)
class Node:
    tag: str
    parent: int
    depth: int
    parts: set[int]
    place: int = 0
    children: list[int] = field(default_factory=list)
    own: int = 0        # characters directly inside
    chars: int = 0      # characters in the whole subtree
    linked: int = 0     # of these, characters in links
    elements: int = 1
    paragraphs: int = 0
    marks: int = 0      # sentence marks


class Page(HTMLParser):
    """The elements of a page that show text, and its text in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, 0, set())]
        self.open, self.hidden = [0], []
        self.pieces: list[tuple[int, str]] = []
        self.feed(html)
        self.close()
        for at in range(len(self.nodes) - 1, 0, -1):
            node, above = self.nodes[at], self.nodes[self.nodes[at].parent]
            if node.tag == "a":
                node.linked = node.chars
            node.paragraphs += node.tag == "p"
            for name in ("chars", "linked", "elements", "paragraphs", "marks"):
                setattr(above, name, getattr(above, name) + getattr(node, name))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            if tag != "body":
                return
            self.hidden = []    # the head was left open
        if tag in HIDDEN:
            self.hidden.append(tag)
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append((self.open[-1], " "))
            return
        if tag in CLOSES_PARAGRAPH:
            self._end({"p"}, {"table", "td", "li", "button"})
        elif tag in CLOSES_SAME:
            self._end(CLOSES_SAME[tag], {"ul", "ol", "dl", "table"})
        parent = self.nodes[self.open[-1]]
        words = re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        node = Node(tag, self.open[-1], parent.depth + 1, {PART_OF[w] for w in words if w in PART_OF}, len(parent.children))
        parent.children.append(len(self.nodes))
        self.open.append(len(self.nodes))
        self.nodes.append(node)

    def _end(self, tags: set[str], within: set[str]) -> None:
        for back in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[back]].tag
            if tag in tags:
                del self.open[back:]
                return
            if tag in within or tag not in INLINE:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            return
        for back in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[back]].tag == tag:
                del self.open[back:]
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.nodes[self.open[-1]]
        size = len(data.strip())
        node.own += size
        node.chars += size
        node.marks += sum(map(data.count, ".,;!?"))
        self.pieces.append((self.open[-1], data))

    def features(self) -> np.ndarray:
        whole, rows, above = max(self.nodes[0].chars, 1), [], {-1: set()}
        for at, node in enumerate(self.nodes):
            parent = self.nodes[max(node.parent, 0)]
            above[at] = above[node.parent] | node.parts | ({len(PARTS) + TAGS.index(node.tag)} if node.tag in TAGS[11:16] else set())
            rows.append([node.depth, node.place, len(parent.children), len(node.children), node.own, node.chars, node.chars / whole,
                         node.linked / max(node.chars, 1), node.chars / node.elements, node.paragraphs, node.marks / max(node.chars, 1),
                         node.chars / max(parent.chars, 1), *(node.tag == t for t in TAGS), *(p in node.parts for p in range(len(PARTS))),
                         *(p in above[at] for p in range(len(PARTS))), *(len(PARTS) + t in above[at] for t in range(11, 16))])
        return np.array(rows, "f4")

    def text(self, chances: np.ndarray) -> str:
        """Text blocks of the elements kept by the likeliest consistent choice."""
        sure = np.clip(chances, 1e-4, 1 - 1e-4)
        dropped, kept = np.log(1 - sure), np.log(sure)
        keep = np.zeros(len(sure), bool)
        for at in range(len(sure) - 1, 0, -1):     # children come after their parents
            keep[at] = kept[at] > dropped[at]
            parent, below = self.nodes[at].parent, dropped[at]
            kept[parent] += max(kept[at], dropped[at])
            dropped[parent] += below
        keep[0] = True
        block_of = list(range(len(self.nodes)))
        for at, node in enumerate(self.nodes[1:], 1):
            keep[at] &= keep[node.parent]
            if node.tag in INLINE:
                block_of[at] = block_of[node.parent]
        blocks: list[list[str]] = []
        last = None
        for at, piece in self.pieces:
            if keep[at]:
                if block_of[at] != last:
                    blocks.append([])
                    last = block_of[at]
                blocks[-1].append(piece)
            elif self.nodes[at].tag not in INLINE:
                last = None
        return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth: split features, bounds and leaf values."""
    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for split, bound, leaf in zip(self.features, self.bounds, self.leaves):
            at = np.zeros(len(rows), np.intp)
            while at[:1].size and at[0] < len(split):
                at = 2 * at + 1 + (rows[every, split[at]] > bound[at])
            total += leaf[at - len(split)]
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Boosting with logistic loss; splits are searched at quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 18)[:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    inner, score = 2 ** depth - 1, np.zeros(len(rows))
    splits, bounds, leaves = np.zeros((trees, inner), np.intp), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.intp)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best = 1e-6
            all_slope, all_bend = slope[here].sum(), bend[here].sum()
            for column in range(len(cuts) if len(here) else 0):
                left = np.cumsum(np.bincount(bins[column, here], slope[here], len(cuts[column]) + 1))[:-1]
                weight = np.cumsum(np.bincount(bins[column, here], bend[here], len(cuts[column]) + 1))[:-1]
                gain = left ** 2 / (weight + 1) + (all_slope - left) ** 2 / (all_bend - weight + 1) - all_slope ** 2 / (all_bend + 1)
                if gain.max() > best:
                    best, splits[tree, node], bounds[tree, node] = gain.max(), column, cuts[column][gain.argmax()]
            at[here] = 2 * node + 1 + (rows[here, splits[tree, node]] > bounds[tree, node])
        at -= inner
        leaves[tree] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + 1)
        score += leaves[tree][at]
    return BoostedTrees(splits, bounds, leaves)


def composed_page(rng: np.random.Generator) -> str:
    """A page of random words for training. Elements of its main text carry ``data-main``."""
    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def prose(low: int, high: int) -> str:
        made = ["".join(rng.choice(list("aeioulnrstdm"), rng.integers(2, 9))) for _ in range(rng.integers(low, high))]
        return " ".join(w + (pick(".", ",") if rng.random() < 0.12 else "") for w in made) + "."

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/x'>{prose(1, 4)}</a></li>" for _ in range(rng.integers(low, high))) + "</ul>"

    def part(name: str, tag: str, inside: str) -> str:
        word = pick(*PARTS[name].split())
        return pick(f"<{tag}>{inside}</{tag}>" if tag != "div" else f"<div class='{word}'>{inside}</div>",
                    f"<{tag} class='{word}'>{inside}</{tag}>", f"<div id='{word}'>{inside}</div>", f"<section class='x-{word}'>{inside}</section>")

    def paragraphs(low: int, high: int, longest: int) -> str:
        return "".join(f"<p>{prose(1, longest)}</p>" for _ in range(rng.integers(low, high)))

    extras = [lambda: part("advert", "div", pick(prose(4, 40), paragraphs(1, 3, 30))), lambda: part("notice", "div", f"<p>{prose(5, 40)}</p>"),
              lambda: part("side", "aside", f"<h2>{prose(1, 4)}</h2>" + pick(links(2, 8), paragraphs(1, 4, 40))),
              lambda: part("form", "form", f"<label>{prose(1, 8)}</label><input>"), lambda: part("share", "div", links(2, 5)),
              lambda: part("comment", "div", "".join(f"<div class='{pick('comment', 'reply', 'item')}'><p>{prose(3, 60)}</p></div>" for _ in range(rng.integers(1, 6))))]

    def some(chance: float) -> str:
        return "".join(extra() for extra in rng.permutation(np.array(extras, object)) if rng.random() < chance)

    body = f"<h1 data-main>{prose(2, 12)}</h1>" * int(rng.random() < 0.85)
    for _ in range(rng.integers(1, 12)):
        body += pick(*["<p data-main>" + prose(1, pick(8, 60, 120)) + "</p>"] * 6, f"<h2 data-main>{prose(1, 8)}</h2>",
                     f"<p data-main>{prose(3, 30)} <a data-main href='/y'>{prose(1, 4)}</a> {prose(2, 30)}</p>",
                     f"<blockquote data-main><p data-main>{prose(5, 40)}</p></blockquote>",
                     "<ul data-main>" + f"<li data-main>{prose(2, 20)}</li>" * 3 + "</ul>",
                     f"<table data-main><tr data-main><td data-main>{prose(1, 6)}</td><td data-main>{prose(1, 6)}</td></tr></table>")
        body += some(0.015)
    if rng.random() < 0.2:      # a short note, of which menus and footers make up most of the page
        body = f"<h1 data-main>{prose(1, 6)}</h1>" * int(rng.random() < 0.85) + f"<p data-main>{prose(1, 12)}</p>" * int(rng.integers(1, 3))
    article = pick(f"<article data-main>{body}</article>", f"<article data-main>{body}</article>", f"<main data-main>{body}</main>",
                   f"<div data-main class='{pick(*PARTS['content'].split())}'>{body}</div>", f"<div data-main>{body}</div>")
    if rng.random() < 0.4:
        article = pick("<main data-main>", "<div data-main>", "<div data-main id='content'>") + some(0.12) + article + some(0.2) + "</div></main>"
    top = part("menu", "nav", links(2, 9)) + (part("edge", "header", prose(1, 12)) if rng.random() < 0.5 else "")
    return f"<html><body>{top}{some(0.25)}{article}{some(0.3)}{part('edge', 'footer', pick(prose(2, 30), links(2, 6)))}</body></html>"


class _LabelledPage(Page):
    def __init__(self, html: str) -> None:
        self.main: dict[int, bool] = {}
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = len(self.nodes)
        super().handle_starttag(tag, attrs)
        if len(self.nodes) > before:
            self.main[before] = tag in ("html", "body") or any(k == "data-main" for k, _ in attrs)


def train_on_composed_pages(pages: int = 500, seed: int = 5) -> BoostedTrees:
    rng = np.random.default_rng(seed)
    made = [_LabelledPage(composed_page(rng)) for _ in range(pages)]
    return train(np.concatenate([p.features()[1:] for p in made]), np.array([p.main[i] for p in made for i in range(1, len(p.nodes))], float))


def extract_text(pages: DataFrame, model: BoostedTrees, html: str = "html") -> DataFrame:
    """The pages with ``text``, their main text: blocks in page order, joined by
    empty lines. Null and empty pages give an empty text; an input column ``text`` is replaced."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts: list[str] = []
            for start in range(0, len(batch), 100):
                parsed = [Page(h or "") for h in batch.iloc[start:start + 100]]
                chances = model.chances(np.concatenate([p.features() for p in parsed]))
                ends = np.cumsum([len(p.nodes) for p in parsed])
                texts += [p.text(part) for p, part in zip(parsed, np.split(chances, ends[:-1]))]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", extracted(pages[html]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_on_composed_pages()).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
