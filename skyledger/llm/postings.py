"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a Parquet table with one row per term and *segment*, a few megabytes of whole
documents. This bounds each posting list by the segment size, however frequent its term. A search
joins the index with the query terms and intersects their posting lists within each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, floor, octet_length, posexplode

from skyledger.llm import batches, frames
from skyledger.llm.words import Words, positions_to_text_indices, split_words
from skyledger.sources.scratch import materialize

SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 16 << 20

# Reserved term that stores a segment's document offsets. It cannot collide with a real word.
_DIRECTORY_TERM = ""
_POSITION_DTYPE = np.dtype("<u4")
_CANDIDATE_BATCH_SIZE = 1 << 18
_WINDOW_BATCH_SIZE = 1 << 16
# Tasks pack each posting into one integer: the position in these low bits, the term code above.
_POSITION_BITS = 32
_FAR = 1 << (_POSITION_BITS - 1)
_SPAN_SCHEMA = (
    "segment long, document int, first_word long, end_word long, exact boolean"
)


class PostingIndex:
    """A stored inverted index. Documents are keyed by ``segment`` and their index within it."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PostingIndex":
        """Index every word in ``text`` and write the index to a new folder, without a shuffle."""
        entry_type = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, n_words: long>"

        def index_partition(record_batches: batches.Batches):
            segments = batches.batch_by_size(
                record_batches, lambda batch: batch.nbytes, segment_bytes
            )
            for segment_idx, segment in enumerate(segments):
                segment_id = batches.get_partition_id() << 32 | segment_idx
                yield _build_inverted_index(segment_id, pa.concat_batches(segment))

        schema = f"segment long, term string, positions binary, documents array<{entry_type}>"
        texts_df = docs.select("doc_id", frames.text_or_empty())
        batches.map_partitions(texts_df, index_partition, schema).write.parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``document``, ``doc_id`` and ``n_words`` for every indexed row."""
        entries = posexplode("documents").alias("document", "entry")
        exploded_df = self.postings.select("segment", entries)
        return exploded_df.select("segment", "document", "entry.*")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of an item (``item_id``, ``text``).

        A shorter, non-empty item is treated as one window. A match is either ``exact`` or has the
        words in order with up to ``slop`` other words between them. Returns spans from
        ``first_word`` to ``end_word`` (exclusive) with their document and ``item_id``; overlapping
        spans may be merged. Items are searched in blocks of ``block_bytes`` to limit broadcast size.
        """
        if window < 1 or slop < 0:
            raise ValueError("The window must be positive, and the slop not negative.")
        sized_df = items.select("item_id", frames.text_or_empty()).distinct()
        sized_df = sized_df.withColumn("bytes", octet_length("text").cast("long") + 16)
        sort_cols = ["text", "item_id"]
        offsets_df = materialize(
            frames.with_exclusive_cumsum(sized_df, sort_cols, "bytes", "before")
        )
        block_id = floor(col("before") / block_bytes)
        block_ids = [
            row[0] for row in offsets_df.select(block_id).distinct().collect()
        ] or [0]
        span_dfs = (
            self._search_block(offsets_df.filter(block_id == n), window, slop)
            for n in block_ids
        )
        return reduce(DataFrame.unionByName, span_dfs)

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        block = items.select("item_id", "text").toArrow()
        words = split_words(block["text"].combine_chunks())
        broadcast_queries = spark.sparkContext.broadcast(
            (block["item_id"].combine_chunks(), words)
        )
        terms = pa.concat_arrays(
            [pa.array([_DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
        )
        codes_df = spark.createDataFrame(
            pa.table({"term": terms, "code": np.arange(len(terms)) - 1})
        )
        ddl = (
            f"{_SPAN_SCHEMA}, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        schema = batches.arrow_schema(ddl)

        def search_segment(key: tuple[pa.Scalar, ...], postings: pa.Table) -> pa.Table:
            item_ids, queries = broadcast_queries.value
            span_batches = []
            segment = _Segment.of(postings, len(queries.vocabulary))
            for spans in segment.search(queries, window, slop):
                matched_ids = item_ids.take(spans.pop("item"))
                columns = {
                    **spans,
                    "item_id": matched_ids,
                    "segment": pa.repeat(key[0], len(matched_ids)),
                }
                span_batches.append(pa.RecordBatch.from_pydict(columns, schema=schema))
            return pa.Table.from_batches(span_batches, schema)

        batches.prepare_workers(spark)
        postings_df = self.postings.join(broadcast(codes_df), "term").drop(
            "term", "documents"
        )
        spans_df = materialize(
            postings_df.groupBy("segment").applyInArrow(search_segment, ddl)
        )
        broadcast_queries.destroy()
        return spans_df


def _build_inverted_index(segment_id: int, batch: pa.RecordBatch) -> batches.Columns:
    """Build a segment's directory row, plus one row per term with its positions sorted ascending."""
    words = split_words(batch["text"])
    postings = np.sort(
        words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    )
    lengths = np.append(len(words.bounds), np.bincount(words.codes))
    positions = np.concatenate(
        [words.bounds, postings], dtype=_POSITION_DTYPE, casting="unsafe"
    )
    entries = pa.StructArray.from_arrays(
        [batch["doc_id"], words.lengths], ["doc_id", "n_words"]
    )
    directory = pa.ListArray.from_arrays([0, len(entries)], entries)
    return {
        "segment": np.full(len(lengths), segment_id),
        "term": pa.concat_arrays(
            [pa.array([_DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
        ),
        "positions": batches.to_binary_array(
            positions, batches.lengths_to_offsets(lengths)
        ),
        "documents": pa.concat_arrays(
            [directory, pa.nulls(len(words.vocabulary), directory.type)]
        ),
    }


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over items. Short rows of ``terms`` are padded with their last term."""

    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, queries: Words, width: int) -> Iterator["_Windows"]:
        lengths = np.minimum(queries.lengths, width)
        window_counts = np.where(lengths > 0, queries.lengths - lengths + 1, 0)
        starts = batches.concat_ranges(queries.bounds[:-1], window_counts)
        item_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            items = item_indices[batch_slice]
            offsets = np.minimum(np.arange(width), lengths[items, None] - 1)
            terms = queries.codes[starts[batch_slice, None] + offsets].astype(np.int64)
            yield cls(items, lengths[items], terms)


@dataclass(frozen=True)
class _Segment:
    """A segment's posting lists for the query terms, as one sorted array between two sentinels."""

    document_bounds: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_terms: int) -> "_Segment":
        table = table.sort_by("code")
        positions, bounds = batches.flatten_column(
            table["positions"].combine_chunks(), _POSITION_DTYPE
        )
        codes = table["code"].to_numpy()[1:]
        lengths = np.diff(bounds)[1:]
        postings = np.repeat(codes << _POSITION_BITS, lengths) | positions[bounds[1] :]
        counts = np.zeros(n_terms, np.int64)
        counts[codes] = lengths
        padded_postings = np.concatenate([[-1 << 62], postings, [1 << 62]])
        return cls(positions[: bounds[1]].astype(np.int64), padded_postings, counts)

    def search(
        self, queries: Words, width: int, slop: int
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield matching spans by intersecting each window's posting lists, rarest term first."""
        list_starts = batches.lengths_to_offsets(self.counts) + 1
        for windows in _Windows.of(queries, width):
            by_rarity = self.counts[windows.terms].argsort(axis=1, kind="stable")
            by_rarity = np.minimum(by_rarity, windows.lengths[:, None] - 1)
            all_window_ids = np.arange(len(by_rarity))
            rarest_terms = windows.terms[all_window_ids, by_rarity[:, 0]]
            for batch_slice in batches.slice_by_size(
                self.counts[rarest_terms], _CANDIDATE_BATCH_SIZE
            ):
                sizes = self.counts[rarest_terms[batch_slice]]
                anchors = self.postings[
                    batches.concat_ranges(list_starts[rarest_terms[batch_slice]], sizes)
                ]
                window_ids = np.repeat(all_window_ids[batch_slice], sizes)
                positions = anchors % (1 << _POSITION_BITS)
                for offsets in by_rarity.T[1:]:
                    terms = windows.terms[window_ids, offsets[window_ids]]
                    expected = (
                        positions + offsets[window_ids] - by_rarity[window_ids, 0]
                    )
                    within_slop = self._next(terms, expected - slop) <= expected + slop
                    window_ids = window_ids[within_slop]
                    positions = positions[within_slop]
                yield self._spans(
                    windows, window_ids, by_rarity[window_ids, 0], positions, slop
                )

    def _next(
        self, terms: np.ndarray, positions: np.ndarray, step: int = 0
    ) -> np.ndarray:
        """Return each term's first position >= ``positions``, or the previous one if step is -1."""
        base = terms << _POSITION_BITS
        nearest_postings = self.postings[
            self.postings.searchsorted(base + positions) + step
        ]
        return np.clip(nearest_postings - base, -_FAR, _FAR)

    def _spans(
        self,
        windows: _Windows,
        window_ids: np.ndarray,
        anchor_offsets: np.ndarray,
        positions: np.ndarray,
        slop: int,
    ) -> dict[str, np.ndarray]:
        """Greedily extend candidates from their anchors; keep single-document spans within slop."""
        first = positions.copy()
        last = positions.copy()
        lengths = windows.lengths[window_ids]
        for step in range(1, windows.terms.shape[1]):
            has_next = anchor_offsets + step < lengths
            has_prev = anchor_offsets - step >= 0
            next_terms = windows.terms[
                window_ids[has_next], anchor_offsets[has_next] + step
            ]
            last[has_next] = self._next(next_terms, last[has_next] + 1)
            prev_terms = windows.terms[
                window_ids[has_prev], anchor_offsets[has_prev] - step
            ]
            first[has_prev] = self._next(prev_terms, first[has_prev], -1)
        extra_words = last + 1 - first - lengths
        bounds = self.document_bounds
        is_match = (extra_words <= slop) & (
            positions_to_text_indices(bounds, first)
            == positions_to_text_indices(bounds, last)
        )
        group_keys = 2 * windows.items[window_ids[is_match]] + (
            extra_words[is_match] == 0
        )
        group_keys, first, end = _merge_overlapping_spans(
            group_keys, first[is_match], last[is_match] + 1
        )
        doc_indices = positions_to_text_indices(bounds, first)
        return {
            "item": group_keys // 2,
            "exact": group_keys % 2 == 1,
            "document": doc_indices,
            "first_word": first - bounds[doc_indices],
            "end_word": end - bounds[doc_indices],
        }


def _merge_overlapping_spans(
    group_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans that share a group key."""
    order = np.lexsort((starts, group_keys))
    group_keys, starts, base = (
        group_keys[order],
        starts[order],
        group_keys[order] << _POSITION_BITS,
    )
    running_max_end = np.maximum.accumulate(base + ends[order])
    is_new_span = base + starts >= np.append(0, running_max_end)[:-1]
    return (
        group_keys[is_new_span],
        starts[is_new_span],
        (running_max_end - base)[np.roll(is_new_span, -1)],
    )
