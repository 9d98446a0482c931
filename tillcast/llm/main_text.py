"""Extract the main text of web pages by classifying text blocks on shallow features (Kohlschütter et al., 2010).

Features include the word count and link density of a block and its neighbours, its position relative to the title, and
a boilerplate hint from its markup. None is used as a hard rule: a decision tree is trained on a small table of labelled
pages, many of which have missing or misleading markup hints. The tree is applied as a SQL expression, so pages are
neither exploded nor shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.html_blocks import BLOCK_FEATURES, extract_blocks
from tillcast.llm.texts import map_texts

BLOCKS_SCHEMA = f"array<struct<text: string, {', '.join(f'{name}: double' for name in BLOCK_FEATURES)}>>"
# SQL feature expressions for the ``block`` at index ``place`` in ``blocks``. A missing neighbour's features default to 0.
FEATURES = (
    *(f"block.{name}" for name in BLOCK_FEATURES),
    *(
        f"coalesce(get(blocks, place + {offset}).{name}, 0)"
        for offset in (-1, 1)
        for name in ("words", "link_density")
    ),
)
MAX_DEPTH = 12
MIN_LEAF_BLOCKS = 20


def _with_blocks(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    def segment_pages(batches: Iterator[pa.Array]) -> Iterator[list]:
        for html_batch in batches:
            yield [extract_blocks(page) for page in html_batch.to_pylist()]

    return pages.select(
        *passthrough_cols,
        map_texts(segment_pages, BLOCKS_SCHEMA, "html").alias("blocks"),
    )


def build_labelled_blocks(
    labelled_pages: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``features`` and ``label`` for each block, given pages with ``html`` and their ``content`` block texts."""
    struct_sql = f"""named_struct('features', array({", ".join(features)}),
                                 'label', double(array_contains(content, block.text) <=> true))"""
    segmented_pages = _with_blocks(labelled_pages, "content")
    blocks = segmented_pages.selectExpr(
        f"inline_outer(transform(blocks, (block, place) -> {struct_sql}))"
    )
    return blocks.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector("features")
    )


def fit_block_tree(
    labelled_pages: DataFrame, features: Sequence[str] = FEATURES
) -> DecisionTreeClassificationModel:
    """Train a decision tree to classify blocks as content or boilerplate. See :func:`build_labelled_blocks` for the input."""
    blocks = build_labelled_blocks(labelled_pages, features).persist()
    try:
        tree_params = {"maxDepth": MAX_DEPTH, "minInstancesPerNode": MIN_LEAF_BLOCKS}
        return DecisionTreeClassifier(**tree_params, impurity="entropy", seed=0).fit(
            blocks
        )
    finally:
        blocks.unpersist()


def tree_to_sql(tree: DecisionTreeClassificationModel, features: Sequence[str]) -> str:
    """Compile the tree to a SQL predicate that is true when it predicts 1, given the SQL for each continuous feature."""
    lines = iter(tree.toDebugString.splitlines()[1:])

    def parse_subtree() -> str:
        line = next(lines).strip()
        split_match = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
        if not split_match:
            return {"Predict: 0.0": "false", "Predict: 1.0": "true"}[line]
        left_sql = parse_subtree()
        _ = next(lines)
        right_sql = parse_subtree()
        return f"IF({features[int(split_match[1])]} <= {split_match[2]}D, {left_sql}, {right_sql})"

    return parse_subtree()


def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text`` (the content blocks in page order, separated by blank lines).

    Character references are decoded, and whitespace within a block, including line breaks and non-breaking spaces, is
    collapsed to a single space. Null or empty ``html`` and pages with no content produce empty text. Pages are not
    truncated, duplicate rows are preserved, other columns are ignored, and empty input produces no rows.
    """
    content = F.expr(
        f"filter(blocks, (block, place) -> {tree_to_sql(tree, FEATURES)}).text"
    )
    return _with_blocks(pages, "page_id", "url").select(
        "page_id", "url", F.array_join(content, "\n\n").alias("text")
    )
