"""Extract the main text of web pages using tag-path ratios (based on Wu et al., CIKM 2013).

An article's paragraphs share a tag path and have more text and punctuation than menus and teasers.
Text length and punctuation are therefore aggregated by path, and their per-block ratios are fused
into one score. Smoothing then boosts headings, lists and tables near high-scoring paragraphs, and
every path close to the top score is kept with all its blocks, however short. For a generic text
container inside an article, the boost is limited by its own ratios, so short notices are dropped.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tickertide.llm.documents import text_or_empty
from tickertide.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    PLAIN,
    Block,
    Page,
    TagPath,
    parse_page,
)
from tickertide.operators.distribution import repartition_if_small

_PUNCTUATION = ".,;:!?。，、；：！？؟،।"
# Score multipliers for paths inside elements marked as content or as an article.
_REGION_WEIGHTS = {PLAIN: 1.0, CONTENT: 8.0, ARTICLE: 64.0}
# Fraction of a score propagated to a child path and to a preceding heading, respectively.
_TREE_DECAY, _PAGE_DECAY = 0.97, 0.9
# Number of blocks after a heading to search for its text; a lead paragraph may follow the title.
_HEADING_LOOKAHEAD = {"h1": 3, "h2": 1, "h3": 1}
# Generic elements that imply no text type, unlike headings, lists, tables, quotes and code.
_LOOSE_TAGS = frozenset("article center div hr main p section".split())
# Density cap, about 150 characters with three punctuation marks. Text this dense is never
# penalised as sparse, regardless of its neighbours.
_PROSE_DENSITY = 25.0
THRESHOLD = 0.6


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main text from ``page_id, url, html`` rows as ``page_id, url, text, n_chars``.

    Character references are decoded and whitespace is collapsed to single spaces. A path is kept
    if it scores at least ``threshold`` times the page's top score. Null, empty and boilerplate-only
    pages produce empty text, and malformed markup is parsed on a best-effort basis. Rows are
    processed independently, so null and duplicate ids pass through. Other columns are ignored, and
    empty input produces an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), threshold) for html in html_batch),
            pa.string(),
        )

    text = arrow_udf(extract_batch, "string")(text_or_empty("html")).alias("text")
    extracted = repartition_if_small(pages).select("page_id", "url", text)
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Concatenate the blocks whose path score meets the threshold, in document order."""
    page = parse_page(html)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    smoothed = _smooth_scores(blocks_by_path, page)
    scores = {
        path: smoothed[path] * _compute_link_penalty_factor(path, blocks)
        for path, blocks in blocks_by_path.items()
    }
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text for block in page.blocks if 0 < scores[block.path] >= min_score
    )


def _compute_density(blocks: list[Block]) -> float:
    """Return the geometric mean of the text ratio and the add-one-smoothed punctuation ratio."""
    non_link_chars = sum(len(block.text) - block.link_chars for block in blocks)
    punctuation_count = sum(
        map("".join(block.text for block in blocks).count, _PUNCTUATION)
    )
    text_ratio = non_link_chars / len(blocks)
    punctuation_ratio = punctuation_count / len(blocks)
    return math.sqrt(text_ratio * (1 + punctuation_ratio))


def _compute_fused_score(path: TagPath, blocks: list[Block]) -> float:
    """Return the path's density, weighted by its region and number of sibling blocks.

    An article's paragraphs share one parent, while each comment or teaser has its own.
    """
    blocks_per_parent = len(blocks) / (path.parent or path).elements
    return (
        _compute_density(blocks)
        * math.sqrt(blocks_per_parent)
        * _REGION_WEIGHTS[path.region]
    )


def _compute_link_penalty_factor(path: TagPath, blocks: list[Block]) -> float:
    """Return 1 up to 50% link density, then decay to 0. Titles are exempt as they may self-link."""
    link_density = sum(block.link_chars for block in blocks) / sum(
        len(block.text) for block in blocks
    )
    return 1.0 if path.tag == "h1" else min(1.0, 2 * (1 - link_density))


def _compute_inheritance_weights(
    blocks_by_path: dict[TagPath, list[Block]], page: Page
) -> dict[TagPath, float]:
    """Return the fraction of its parent's score that each generic ``div`` in an article inherits.

    The weight depends on the div's density relative to its parent's. Headings, lists and similar
    elements are naturally short, so divs inside or around them are exempt.
    """
    article_paths = [path for path in page.paths[1:] if path.parent.region == ARTICLE]
    densities = defaultdict(float)
    contains_structure = set()
    inside_structure = set()
    densities.update(
        (path, min(_compute_density(blocks_by_path[path]), _PROSE_DENSITY))
        for path in blocks_by_path
    )
    for path in reversed(article_paths):
        densities[path.parent] = max(densities[path.parent], densities[path])
        if densities[path] and (
            path.tag not in _LOOSE_TAGS or path in contains_structure
        ):
            contains_structure.add(path.parent)
    for path in article_paths:
        if path.tag not in _LOOSE_TAGS or path.parent in inside_structure:
            inside_structure.add(path)
    divs = (
        {path for path in article_paths if path.tag == "div" and densities[path]}
        - contains_structure
        - inside_structure
    )
    return {div: math.sqrt(densities[div] / densities[div.parent]) for div in divs}


def _smooth_scores(
    blocks_by_path: dict[TagPath, list[Block]], page: Page
) -> dict[TagPath, float]:
    """Propagate scores up to parents, down to children, and then to preceding headings."""
    fused_scores = {
        path: _compute_fused_score(path, blocks)
        for path, blocks in blocks_by_path.items()
    }
    scores = {path: fused_scores.get(path, 0.0) for path in page.paths}
    for path in reversed(page.paths[1:]):
        # Within an article, scores propagate to its root. Elsewhere, only paragraphs and
        # multi-block paths boost their direct parent.
        parent = path.parent
        if parent.region == ARTICLE:
            scores[parent] = max(scores[parent], scores[path])
        elif path.region == parent.region and (
            path.tag == "p" or len(blocks_by_path.get(path, ())) > 1
        ):
            scores[parent] = max(scores[parent], fused_scores.get(path, 0.0))
    weights = _compute_inheritance_weights(blocks_by_path, page)
    for path in page.paths[1:]:
        scores[path] = max(
            scores[path], scores[path.parent] * _TREE_DECAY * weights.get(path, 1.0)
        )

    paths = [block.path for block in page.blocks]
    for i in reversed(range(len(paths))):
        window = paths[i : i + 1 + _HEADING_LOOKAHEAD.get(paths[i].tag, 0)]
        best_path = max(window[1:] or window, key=scores.get)
        for path in window[: window.index(best_path)]:
            scores[path] = max(scores[path], scores[best_path] * _PAGE_DECAY)
    return scores
