"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from skyledger.llm import frames
from skyledger.llm.postings import PostingIndex
from skyledger.sources.scratch import materialize_result, create_scratch_folder

WINDOW_WORDS = 13
SLOP_WORDS = 2
CONTAMINATION_THRESHOLD_PERCENT = 5


def build_temporary_index(docs_df: DataFrame) -> PostingIndex:
    """Index the documents in the shared scratch folder, for use by a single application."""
    return PostingIndex.build(
        docs_df, f"{create_scratch_folder(docs_df.sparkSession, 'postings')}/index"
    )


def measure_contamination(
    index: PostingIndex,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match of any ``window``
    consecutive words of an item), the exactly matched ``item_ids``, ``n_near`` (words covered by
    exact or proximity matches) and ``contaminated`` (``n_hit`` is nonzero and at least
    ``threshold_percent`` of ``n_words``).

    Null and empty texts have no words in either input. Returns one row per indexed row, even for
    duplicate or null ids. Duplicate items count once. An item with a null id contributes to the
    counts but is not listed. An empty benchmark matches nothing, and other columns are ignored.
    """
    doc_keys = ["segment", "document"]
    preceding_window = Window.partitionBy(*doc_keys).orderBy(
        "first_word", "end_word", "exact"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_newly_covered_words(condition: Column) -> Column:
        end = when(condition, col("end_word"))
        return greatest(
            lit(0), end - greatest("first_word", F.max(end).over(preceding_window))
        )

    spans_df = index.search(benchmark_df, window, slop).withColumns(
        {
            "n_hit": count_newly_covered_words(col("exact")),
            "n_near": count_newly_covered_words(lit(True)),
        }
    )
    hits_df = spans_df.groupBy(*doc_keys).agg(
        F.sum("n_hit").alias("n_hit"),
        F.sum("n_near").alias("n_near"),
        sort_array(collect_set(when(col("exact"), col("item_id")))).alias("item_ids"),
    )
    coverage_df = (
        index.documents().join(hits_df, doc_keys, "left").fillna(0, ["n_hit", "n_near"])
    )
    n_hit = col("n_hit")
    return coverage_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        coalesce("item_ids", array()).alias("item_ids"),
        "n_near",
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all columns.

    Each row is evaluated on its own text. The index is as large as the corpus, so it is deleted as
    soon as the search finishes.
    """
    row_key = frames.row_key(frames.doc_id(), frames.text_hash()).alias("doc_id")

    def find_contaminated_keys() -> DataFrame:
        index = build_temporary_index(docs_df.select(row_key, frames.text_or_empty()))
        coverage_df = measure_contamination(
            index, benchmark_df, window, 0, threshold_percent
        )
        return coverage_df.filter("contaminated").select("doc_id")

    contaminated_keys_df = materialize_result(
        docs_df.sparkSession, find_contaminated_keys
    )
    packed_df = docs_df.select(frames.pack_row(), row_key)
    return frames.unpack_row(
        packed_df.join(contaminated_keys_df, "doc_id", "left_anti")
    )
