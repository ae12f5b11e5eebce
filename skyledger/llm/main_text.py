"""Extract the main text of web pages using a tree-structured graphical model of the DOM.

The model is trained on a bounded sample of labelled pages and applied to all pages without a
shuffle. When no labels are available, they are derived from pages whose markup identifies the
article.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from skyledger.llm import dom
from skyledger.llm.batches import map_batches
from skyledger.llm.example_pages import generate_example_pages
from skyledger.llm.page_features import BLOCK_SEPARATOR, PageForest
from skyledger.llm.tree_model import TreeModel

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 200_000
EXAMPLE_PAGES = 400


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and the model's ``confidence`` for each row.

    Keeps the text of nodes with a content probability above 0.5. Character references are decoded,
    whitespace within a block (including ``<br>``) collapses to one space, and blocks are joined by
    a blank line. ``confidence`` is the lowest marginal probability of any node's predicted state.

    Pages are parsed in full, however long, deeply nested or malformed. Null or empty pages, and
    pages without content, produce empty text. Duplicate rows and null ids or URLs are processed
    normally, empty input returns no rows, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch):
        parsed = _parse_pages(batch)
        content_probs = model.marginals(parsed.forest, parsed.features())
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": list(parsed.texts(content_probs > 0.5)),
            "confidence": np.minimum.reduceat(
                np.maximum(content_probs, 1 - content_probs), parsed.roots
            ),
        }

    input_df = pages_df.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) html"
    )
    return map_batches(
        input_df,
        extract_batch,
        "page_id long, url string, text string, confidence double",
    )


def train_extractor(
    labelled_df: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    examples: int = EXAMPLE_PAGES,
) -> TreeModel:
    """Fit the model to pages (``html``) labelled with their ground-truth main ``text``.

    Uses at most ``sample_size`` pages, each no larger than ``SAMPLE_PAGE_BYTES``, plus ``examples``
    synthetic pages. Each page is also included with its markup hints masked, so that the model
    learns to work without them.
    """
    sample_df = _sample_pages(labelled_df.select("html", "text").dropna(), sample_size)
    training_pairs = [
        *sorted(map(tuple, sample_df.collect())),
        *generate_example_pages(examples),
    ]
    if not training_pairs:
        raise ValueError("There are no labelled pages to learn from.")
    trees = [dom.parse(html) for html, _ in training_pairs]
    augmented = PageForest(trees * 2)
    features = np.vstack(
        [PageForest(trees).features(), PageForest(trees, blind=True).features()]
    )
    labels = augmented.labels(
        _label_content_nodes(augmented, [text for _, text in training_pairs] * 2)
    )
    return TreeModel.fit(augmented.forest, features, labels)


def label_by_markup(pages_df: DataFrame, sample_size: int = SAMPLE_PAGES) -> DataFrame:
    """Sample pages with ``<article>`` or ``<main>`` tags and derive ``text`` from their markup."""

    def label_batch(batch: pa.RecordBatch):
        parsed = _parse_pages(batch)
        texts = parsed.texts(parsed.in_article & ~parsed.in_furniture)
        return {"html": batch["html"], "text": list(texts)}

    article_pages_df = pages_df.select("html").filter(
        col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    return map_batches(
        _sample_pages(article_pages_df, sample_size),
        label_batch,
        "html string, text string",
    )


def _parse_pages(batch: pa.RecordBatch) -> PageForest:
    return PageForest([dom.parse(html) for html in batch["html"].to_pylist()])


def _sample_pages(pages_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct pages with the lowest hashes, shuffling only hashes to select them."""
    hashed_df = pages_df.filter(octet_length("html") <= SAMPLE_PAGE_BYTES)
    hashed_df = hashed_df.withColumn("hash", xxhash64("html"))
    sample_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(sample_size)
    )
    return (
        hashed_df.join(broadcast(sample_hashes_df), "hash")
        .dropDuplicates(["hash"])
        .drop("hash")
    )


def _label_content_nodes(pages: PageForest, texts: Sequence[str]) -> np.ndarray:
    """Flag content text nodes by aligning each page's blocks with its ground-truth text."""
    is_content = np.zeros(len(pages.forest.parents), bool)
    for tree, root, text in zip(pages.trees, pages.roots, texts):
        blocks = dom.get_block_texts(tree.runs)
        matcher = SequenceMatcher(
            None, list(blocks.values()), text.split(BLOCK_SEPARATOR), False
        )
        block_ids = list(blocks)
        matches = matcher.get_matching_blocks()
        matched_ids = {
            block_id
            for start, _, size in matches
            for block_id in block_ids[start : start + size]
        }
        is_content[
            [root + run.node for run in tree.runs if run.block in matched_ids]
        ] = True
    return is_content
