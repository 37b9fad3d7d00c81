"""Main text of web pages by boosted trees over the elements of the page tree.

The trees give every element the odds of belonging to the article.  Decoding
then picks the most likely consistent labelling: what stands inside a dropped
element is dropped with it.

The trees are fitted on a bounded sample of the pages.  Landmarks (article,
navigation, advert and the like) tell the classes there; a page without them
is labelled by where its prose is.  Each sampled page is then also shown to the
trees with other or meaningless names, without its article's wrapper and with
further blocks around it, so that they learn to tell an article by its text,
links and neighbours where names say nothing.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.llm.page_tree import (AROUND, AROUND_TAGS, INLINE, SILENT, WITHIN, WITHIN_TAGS, Element, block_texts, page_features,
                                     page_order, parse_page, text_sizes)
from windsight.llm.text_blocks import map_batches

#: Pages that the trees are fitted on, those with the lowest id hash.
SAMPLE_PAGES = 200
#: Times that each of them is shown with changed markup.
VARIANTS = 4
SEED = 7
#: Elements that only hold the others.
TOP = ("html", "body")


def is_around(element: Element) -> bool:
    return element.tag in AROUND_TAGS or element.tag in SILENT or bool(element.words & AROUND)


def landmark_labels(order: list[Element]) -> dict[Element, bool]:
    """Whether each element is inside an article landmark and no surrounding one."""
    labels: dict[Element | None, int] = {None: 0}
    for element in order:
        over = labels[element.parent]
        if is_around(element):
            labels[element] = -1
        elif over == 0 and element.tag not in TOP and (element.tag in WITHIN_TAGS or element.words & WITHIN):
            labels[element] = 1
        else:
            labels[element] = over
    return {e: labels[e] == 1 for e in order}


def prose_labels(order: list[Element]) -> dict[Element, bool]:
    """Whether each element is part of the page's prose, told by text and links alone.

    The prose is in the innermost element with two thirds of the page's text
    outside links, surrounding landmarks aside.  Blocks inside it that are
    mostly links don't count.
    """
    chars, links, _ = text_sizes(order)
    prose = {e: 0 if is_around(e) else chars[e] - links[e] for e in order}
    at = order[0]
    while inside := [c for c in at.children() if c.tag not in INLINE and 3 * prose.get(c, 0) > 2 * prose[order[0]]]:
        at = inside[0]
    labels: dict[Element | None, bool] = {None: False}
    for element in order:
        mostly_links = element.tag not in INLINE and 2 * links[element] > chars[element]
        labels[element] = (element is at or labels[element.parent]) and not is_around(element) and not mostly_links
    return {e: labels[e] and (e.tag not in TOP) for e in order}


def element_labels(order: list[Element]) -> dict[Element, bool]:
    labels = landmark_labels(order)
    return labels if any(labels.values()) else prose_labels(order)


def vary_markup(order: list[Element], labels: dict[Element, bool], draw: random.Random) -> None:
    """Rename the landmarks of a page, drop or nest its article's wrapper and add a surrounding block, by chance.

    ``labels`` stays right: it tells the classes of the page as it was.
    """
    named = draw.random() < 0.5
    for element in order:
        top = element.parent is None or element.tag in TOP
        if top or element.tag in SILENT or element.tag in INLINE:
            continue
        outermost = labels[element] != labels[element.parent]
        if labels[element] and outermost and element.tag not in ("p", "h1", "h2", "h3"):
            if draw.random() < 0.3:
                _unwrap(element)
            else:
                element.tag = draw.choice(("article", "main", "div", "section")) if named else "div"
                element.words = frozenset(draw.sample(sorted(WITHIN), 1)) if named and element.tag in ("div", "section") else frozenset()
            if draw.random() < 0.5:
                _add_block(order, labels, element, draw)
            for _ in range(draw.choice((0, 0, 1, 2))):
                _wrap(element)
        elif is_around(element):
            kind = draw.random()
            if kind < 0.4:
                element.tag, element.words = "div", frozenset(draw.sample(sorted(AROUND), 1))
            elif kind < 0.7:
                element.tag, element.words = "div", frozenset()


def _unwrap(element: Element) -> None:
    holder = element.parent
    at = holder.parts.index(element)
    holder.parts[at:at + 1] = element.parts
    for child in element.children():
        child.parent = holder


def _wrap(element: Element) -> None:
    """Put a plain element between an article and what holds it; an unwrapped article has none."""
    holder = element.parent
    if element in holder.parts:
        wrapper = Element("div", frozenset(), holder)
        wrapper.parts.append(element)
        holder.parts[holder.parts.index(element)] = wrapper
        element.parent = wrapper


def _add_block(order: list[Element], labels: dict[Element, bool], article: Element, draw: random.Random) -> None:
    """Add reader comments, a form or the like, worded like the page, at the end of the article or of what holds it."""
    text = " ".join(p for e in order for p in e.parts if isinstance(p, str) and e.tag == "p").split()
    holder = draw.choice([article, article.parent])
    if holder is article and article not in holder.parent.parts:
        holder = article.parent
    tag = draw.choice(("aside", "form", "header", "div", "div", "div", "section"))
    block = Element(tag, frozenset() if tag in AROUND_TAGS else frozenset(draw.sample(sorted(AROUND), 1)), holder)
    holder.parts.append(block)
    labels[block] = False
    for _ in range(draw.randint(1, 4)):
        at = draw.randrange(len(text) + 1)
        child = Element("p", frozenset(), block)
        child.parts.append(" ".join(text[at:at + draw.randint(2, 40)]))
        block.parts.append(child)
        labels[child] = False


class BoostedTrees:
    """Boosted trees as arrays over all their nodes, to walk every tree at once for all elements of a page."""

    def __init__(self, model):
        #: Feature, threshold, next node if at most the threshold, next node if above, value; a leaf leads to itself.
        nodes: list[tuple] = []
        self.depth = 0

        def add(node, weight: float, depth: int) -> int:
            at = len(nodes)
            nodes.append((0, 0.0, at, at, weight * node.prediction()))
            self.depth = max(self.depth, depth)
            if node.subtreeDepth():
                split = node.split()
                nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild(), weight, depth + 1),
                             add(node.rightChild(), weight, depth + 1), 0.0)
            return at

        self.roots = np.array([add(tree._call_java("rootNode"), weight, 0) for weight, tree in zip(model.treeWeights, model.trees)])
        self.feature, self.threshold, self.left, self.right, self.value = map(np.array, zip(*nodes))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Half the log odds of each row."""
        at, row = np.tile(self.roots, (len(rows), 1)), np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.value[at].sum(axis=1)


def sampled_pages(pages: DataFrame) -> list[str]:
    """At most ``SAMPLE_PAGES`` pages, those with the lowest id hashes.

    Hashes alone settle which, so only the chosen pages travel with their text.
    """
    hashed = pages.where("html != ''").select(F.xxhash64("page_id").alias("hash"), "html")
    last = hashed.select("hash").orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    if last is None:
        return []
    return [r.html for r in hashed.where(F.col("hash") <= last).orderBy("hash", F.xxhash64("html")).limit(SAMPLE_PAGES).collect()]


def fit_trees(pages: DataFrame) -> BoostedTrees | None:
    """Fit on at most ``SAMPLE_PAGES`` pages; if they have no elements of both classes there is no model."""
    draw, rows = random.Random(SEED), []
    for html in sampled_pages(pages):
        for variant in range(1 + VARIANTS):
            order = page_order(parse_page(html))
            labels = element_labels(order)
            if variant:
                vary_markup(order, labels, draw)
                order = page_order(order[0])
            for element in reversed(order):  # what holds a part of the article has to be kept too
                if labels.get(element) and element.parent:
                    labels[element.parent] = True
            rows += [(float(labels.get(e, False)), Vectors.dense([float(v) for v in x])) for e, x in zip(order, page_features(order)) if decides(e)]
    if len({y for y, _ in rows}) < 2:
        return None
    frame = pages.sparkSession.createDataFrame(rows, ["label", "features"])
    return BoostedTrees(GBTClassifier(maxIter=20, maxDepth=5, seed=SEED, stepSize=0.3).fit(frame.coalesce(2)))


def decides(element: Element) -> bool:
    """Whether an element is judged by itself.  The page's root and body only
    hold others, and inline elements without a name go with what holds them."""
    return element.tag not in TOP and (element.tag not in INLINE or bool(element.words))


def consistent_choice(order: list[Element], margins: np.ndarray) -> set[Element]:
    """The kept elements of the likeliest labelling in which no dropped element holds a kept one."""
    keep, drop = {}, {}
    for element, margin in zip(reversed(order), margins[::-1].tolist()):
        inside = element.children() if element.tag not in SILENT else []
        own = decides(element)
        odds = min(max(2 * margin, -50.0), 50.0)
        drop[element] = -own * math.log1p(math.exp(odds)) + sum(drop[c] for c in inside)
        keep[element] = -own * math.log1p(math.exp(-odds)) + sum(max(keep[c], drop[c]) if decides(c) else keep[c] for c in inside)
    kept: set[Element] = set()
    for element in order:
        if (element.parent is None or element.parent in kept) and (not decides(element) or keep[element] > drop[element]):
            kept.add(element)
    return kept


def main_texts(pages: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    The whole page is read.  Blocks are joined by line feeds.  A null or empty
    page has an empty text.  Without a model, landmarks and prose decide.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def text(html: str) -> str:
        order = page_order(parse_page(html))
        if shared.value:
            kept = consistent_choice(order, shared.value.margins(np.array(page_features(order), float)))
        else:
            kept = {e for e, inside in element_labels(order).items() if inside}
        return "\n".join(block_texts(order[0], {e for e in kept if e.tag not in TOP}))

    def rows(batch: pa.RecordBatch) -> dict:
        texts = [text(html) if html else "" for html in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                "n_chars": pa.array(list(map(len, texts)), pa.int64())}

    return map_batches(pages.selectExpr("cast(page_id as long) page_id", "url", "html"), rows,
                       "page_id long, url string, text string, n_chars long")
