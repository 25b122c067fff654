"""Extract the main text of web pages using a decision tree over flat text blocks.

Each block is classified by its word count and link density and those of its neighbours
(Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010).
Counts alone cannot distinguish a user comment from an article paragraph, so the tree also uses
markup features. The tree is trained with MLlib and applied to each row as a column expression, so
inference needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import text_or_empty
from kickstand.llm.html_blocks import extract_text_blocks


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are True for main text and False for boilerplate."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def fit_block_tree(
    labelled_pages: DataFrame, max_depth: int = 8, min_leaf_blocks: int = 4
) -> SplitNode | bool:
    """Train a block classifier on a small DataFrame of ``html`` and expected ``main_text``.

    A block is labelled as main text if its words appear consecutively in the page's ``main_text``.
    If there are no training blocks, the returned tree keeps every block.
    """
    main_text = F.regexp_replace(text_or_empty("main_text"), r"(?U)\s+|^|$", " ")

    def build_example(block: Column, index: Column) -> Column:
        is_main = F.contains(main_text, F.concat(F.lit(" "), block.text, F.lit(" ")))
        features = [
            value.alias(name) for name, value in _block_features(block, index).items()
        ]
        return F.struct(is_main.cast("double").alias("label"), *features)

    blocks = _with_blocks(labelled_pages.select("html", "main_text"))
    examples = blocks.select(F.inline(F.transform("blocks", build_example))).cache()
    try:
        if not examples.count():
            return True
        feature_names = examples.columns[1:]
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, maxBins=128, seed=0
        )
        assembled = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        return _convert_mllib_tree(
            classifier.fit(assembled)._call_java("rootNode"), feature_names
        )
    finally:
        examples.unpersist()


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``, the main-text blocks joined by single spaces.

    Returns one row per input row, including duplicates. Ids and URLs pass through unchanged. The
    text is empty if ``html`` is null or no block is classified as main text.
    """
    main_blocks = F.filter(
        "blocks",
        lambda block, index: _tree_to_column(tree, _block_features(block, index)),
    )
    blocks = _with_blocks(pages.select("page_id", "url", "html"))
    return blocks.select(
        "page_id", "url", F.concat_ws(" ", main_blocks.text).alias("text")
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    def is_article_text(block: Column) -> Column:
        return block.in_article & ~block.in_furniture & (block.link_density < 1)

    has_article = F.exists("blocks", is_article_text)
    # Exploding a one-element array stops Catalyst from inlining this page-level check into the
    # per-block expressions.
    return pages.withColumn(
        "blocks", extract_text_blocks(text_or_empty("html"))
    ).withColumn("has_article", F.explode(F.array(has_article)))


def _block_features(block: Column, index: Column) -> dict[str, Column]:
    """Return a block's feature columns. Neighbour features default to 0 at page boundaries."""
    prev_block = F.get("blocks", index - 1)
    next_block = F.get("blocks", index + 1)
    features = {
        "in_furniture": block.in_furniture,
        "in_article": block.in_article,
        "beside_article": F.col("has_article") & ~block.in_article,
        "in_prose": block.in_prose,
        "words": block.words,
        "link_density": block.link_density,
        "words_before": prev_block.words,
        "link_density_before": prev_block.link_density,
        "words_after": next_block.words,
        "link_density_after": next_block.link_density,
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _convert_mllib_tree(node, feature_names: list[str]) -> SplitNode | bool:
    """Convert an MLlib tree to ``SplitNode`` form. PySpark exposes its nodes only as Java objects."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    children = [
        _convert_mllib_tree(child, feature_names)
        for child in (node.leftChild(), node.rightChild())
    ]
    return SplitNode(feature_names[split.featureIndex()], split.threshold(), *children)


def _tree_to_column(tree: SplitNode | bool, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    left = _tree_to_column(tree.at_most, features)
    right = _tree_to_column(tree.above, features)
    return F.when(features[tree.feature] <= tree.threshold, left).otherwise(right)
