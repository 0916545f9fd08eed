"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block with its log-odds of being content, adjusted by the page's markup. The
scores become source and sink capacities. Smoothness edges penalise giving different labels to neighbours in
reading order or in the element tree, so a short line in an article is kept and a long one in a sidebar is dropped.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import mul
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, length, xxhash64

from tickerlake.llm.corpus import map_rows, hash_fraction, utf8_of
from tickerlake.llm.min_cut import find_source_side
from tickerlake.llm.page_blocks import BOILERPLATE, CONTENT, NEUTRAL, OUTSIDE, Block
from tickerlake.llm.page_layout import PROSE_TAGS, analyze_page_layout


class BlockFeatures(NamedTuple):
    """A block's feature vector, or the classifier's weight for each feature."""

    constant: float
    log_length: float
    link_density: float
    ends_sentence: float
    is_prose: float
    in_core: float


# The maximum number of labelled blocks used for training, and the number of pages sampled to collect them.
MAX_TRAINING_BLOCKS = 50_000
TRAINING_PAGES = 2_000
# Training starts from these weights and is regularised towards them.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-2.0,
    log_length=0.5,
    link_density=-5.0,
    ends_sentence=0.3,
    is_prose=0.7,
    in_core=3.0,
)

_PRIOR_STRENGTH = 0.05
# Log-odds added to a block's score, by zone.
_ZONE_LOG_ODDS = {CONTENT: 4.0, NEUTRAL: 0.0, OUTSIDE: -2.0, BOILERPLATE: -20.0}
# Cut costs for consecutive blocks, and for blocks whose elements share a parent or a grandparent.
_ADJACENT_COST = 0.3
_SIBLING_COST = 1.2
_COUSIN_COST = 0.4
_CAPACITY_SCALE = 100


def fit_block_classifier(
    pages: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    n_sample_pages: int = TRAINING_PAGES,
) -> BlockFeatures:
    """Fit weights on blocks marked up as content or boilerplate. Return the prior weights if there are none."""
    sampled_pages = pages.filter(
        hash_fraction("page_id", "url") * pages.count() <= n_sample_pages
    )
    output_schema = "blocks array<struct<features:array<double>,is_content:boolean>>"
    blocks = map_rows(
        sampled_pages, [], _extract_labelled_blocks, [utf8_of("html")], output_schema
    ).select(inline("blocks"))
    sample = (
        blocks.orderBy(xxhash64("features"), "is_content").limit(max_blocks).collect()
    )
    if not sample:
        return PRIOR_WEIGHTS
    features, labels = (np.array(column, float) for column in zip(*sample))
    weights = prior = np.array(PRIOR_WEIGHTS)
    # Newton's method with a fixed upper bound on the Hessian of the logistic loss, so steps never overshoot.
    hessian_bound = features.T @ features / (
        4 * len(sample)
    ) + _PRIOR_STRENGTH * np.eye(len(prior))
    for _ in range(100):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = features.T @ errors / len(sample) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockFeatures(*weights.tolist())


def extract_main_text(
    pages: DataFrame,
    weights: BlockFeatures = PRIOR_WEIGHTS,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns, the content blocks of ``html`` as ``text``, and ``n_chars`` in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in page order.
    A null page or a page without content yields an empty string. Malformed markup is parsed on a best-effort basis.
    A block is dropped if both labels cost the same. Duplicate rows are preserved, and empty input returns no rows.
    """
    extracted = map_rows(
        pages,
        keep,
        partial(_extract_page_text, weights),
        [utf8_of("html")],
        "text string",
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_page_text(weights: BlockFeatures, html: bytes) -> tuple[str]:
    blocks = analyze_page_layout(html.decode(errors="replace"))
    gains = [
        round(
            _CAPACITY_SCALE
            * (
                sum(map(mul, weights, _extract_features(block)))
                + _ZONE_LOG_ODDS[block.zone]
            )
        )
        for block in blocks
    ]
    content_mask = find_source_side(gains, _generate_smoothness_edges(blocks))
    return (
        " ".join(
            block.text for block, is_content in zip(blocks, content_mask) if is_content
        ),
    )


def _extract_labelled_blocks(html: bytes) -> tuple[list[tuple]]:
    labelled_blocks = [
        block
        for block in analyze_page_layout(html.decode(errors="replace"))
        if block.zone in (CONTENT, BOILERPLATE)
    ]
    return (
        [
            (list(_extract_features(block)), block.zone == CONTENT)
            for block in labelled_blocks
        ],
    )


def _extract_features(block: Block) -> BlockFeatures:
    # Ignore the link density of a headline, which often links to its own article.
    is_headline = block.in_core and block.element.tag == "h1"
    return BlockFeatures(
        1.0,
        min(max(math.log(len(block.text) / 60), -1.5), 2.5),
        0.0 if is_headline else block.linked_chars / len(block.text),
        float(block.text[-1] in ".!?…。"),
        float(block.element.tag in PROSE_TAGS),
        float(block.in_core),
    )


def _generate_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessor and to the last blocks sharing its parent and grandparent.

    No edge connects a block marked as boilerplate to one that is not, so a cut between them costs nothing.
    """
    last_index: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        parent = block.element.parent
        is_boilerplate = block.zone == BOILERPLATE
        for cost, ancestor in (
            (_ADJACENT_COST, None),
            (_SIBLING_COST, parent),
            (_COUSIN_COST, parent and parent.parent),
        ):
            edge_key = cost, ancestor, is_boilerplate
            if edge_key in last_index:
                yield last_index[edge_key], index, round(_CAPACITY_SCALE * cost)
            last_index[edge_key] = index
