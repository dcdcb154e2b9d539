"""Main text extraction from web pages, by minimum-cut labelling of their text blocks.

A linear classifier gives each block its log-odds of being content, based on its position, text features and
surrounding markup. These scores become the source and sink capacities. Edges on the same scale connect each block to
the previous block and to its previous sibling, with higher capacity for blocks that are closer in the DOM tree and
have similar markup. The maximum flow gives the labelling that minimises the combined unary and pairwise cost.

The classifier weights can be learnt from the crawl itself: pages with explicit article markup supply the labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.html_blocks import Page, Role
from almanac.llm.logistic import fit_dense
from almanac.llm.min_cut import min_cut_source_side
from almanac.llm.page_outline import BlockFeatures, PageOutline
from almanac.llm.tasks import batched_udf

DEFAULT_WEIGHTS = BlockFeatures(
    constant=-3.0,
    in_story=3.5,
    is_title=2.5,
    doublings=0.15,
    ends_sentence=0.2,
    is_paragraph=0.5,
    is_heading=0.4,
    links=-1.1,
    in_landmark=-4.0,
    in_form=-3.5,
    in_named_side=-3.5,
    in_hinted_side=-0.6,
    in_other_article=-3.5,
)
# Cap on a crawl's total sample weight (in blocks), and the regularisation strength towards the default weights.
CRAWL_STRENGTH, PRIOR_STRENGTH = 200.0, 20.0
NEGATIVE_AUGMENTATIONS = (
    {"in_story": 0},
    {"in_landmark": 1},
    {"in_form": 1},
    {"in_named_side": 1},
    {"in_other_article": 1},
)

# Penalty for labelling two adjacent sibling blocks differently, and the factor applied to it if their markup differs.
SMOOTHNESS, ACROSS_MARKUP = 1.0, 0.25
# Capacity units per unit of log-odds.
CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add or replace ``text`` with the article extracted from ``html``, without menus, notices, adverts or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with spaces
    in page order. Null pages, empty pages and pages without an article give an empty string. Ties between labellings
    go to the one with less content. All rows and other columns are preserved, including duplicates and nulls, so
    empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", weights) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", batched_udf(extract_batch, "string")(F.make_valid_utf8("html"))
    )


def fit_block_classifier(pages: DataFrame) -> BlockFeatures:
    """Fit weights for :func:`extract_main_text` on all pages whose main content is marked up as an article.

    Null and empty pages are ignored, and duplicate pages count once per occurrence. If there are no usable pages,
    as with empty input, the default weights are returned.
    """

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        example_counts = Counter(
            example
            for batch in batches
            for html in batch["html"]
            for example in _generate_training_examples(html.as_py() or "")
        )
        examples = pa.array(
            [list(map(int, example)) for example in example_counts],
            pa.list_(pa.int32()),
        )
        yield pa.record_batch(
            {"case": examples, "blocks": pa.array(example_counts.values(), pa.int64())}
        )

    html_df = pages.select(F.make_valid_utf8("html").alias("html"))
    partial_counts = html_df.mapInArrow(count_examples, "case array<int>, blocks long")
    # Safe to collect: a dozen flags and one log-scaled feature give at most a few thousand distinct examples.
    total_counts = sorted(partial_counts.groupBy("case").sum("blocks").collect())
    examples = np.array([example for example, _ in total_counts], float).reshape(
        -1, len(DEFAULT_WEIGHTS) + 1
    )
    sample_weights = np.array([count for _, count in total_counts], float)
    sample_weights *= CRAWL_STRENGTH / max(sample_weights.sum(), CRAWL_STRENGTH)
    return BlockFeatures(
        *fit_dense(
            examples[:, 1:],
            examples[:, 0],
            sample_weights,
            np.array(DEFAULT_WEIGHTS),
            PRIOR_STRENGTH,
        ).tolist()
    )


def _generate_training_examples(html: str) -> Iterator[tuple[float, ...]]:
    """Yield ``(label, *features)`` per block. Only the title and article blocks not flagged as boilerplate are positive.

    A crawl may contain no long boilerplate, so each positive body block also yields a synthetic negative with one
    feature flipped. This teaches the model that content-like text does not outweigh boilerplate markup.
    """
    outline = PageOutline(page := Page(html))
    for index, block in enumerate(
        outline.features() if page.elements[outline.story].role == Role.ARTICLE else ()
    ):
        is_content = block.is_title or (
            block.in_story and not block.links and not any(block.side_marks)
        )
        yield is_content, *block
        if is_content and not block.is_title:
            yield False, *block._replace(
                **NEGATIVE_AUGMENTATIONS[index % len(NEGATIVE_AUGMENTATIONS)]
            )


def extract_page_text(html: str, weights: Sequence[float] = DEFAULT_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    return " ".join(
        block.text
        for block, is_content in zip(
            page.blocks, min_cut_source_side(*build_flow_network(page, weights))
        )
        if is_content
    )


def build_flow_network(
    page: Page, weights: Sequence[float]
) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Return each block's terminal capacity (positive: from the source, negative: to the sink) and the block edges."""
    features = PageOutline(page).features()
    edges = []
    last_block_by_parent = {}

    def add_edge(u: int, v: int, proximity: float) -> None:
        markup_factor = (
            1 if features[u].side_marks == features[v].side_marks else ACROSS_MARKUP
        )
        edges.append(
            (u, v, round(CAPACITY_SCALE * SMOOTHNESS * proximity * markup_factor))
        )

    for index, block in enumerate(page.blocks):
        if index:
            add_edge(index - 1, index, 0.5 ** max(block.distance - 2, 0))
        parent = page.elements[block.element].parent
        if (sibling := last_block_by_parent.get(parent, index)) < index - 1:
            add_edge(sibling, index, 0.5)
        last_block_by_parent[parent] = index
    return [
        round(CAPACITY_SCALE * sumprod(weights, block)) for block in features
    ], edges
