"""Pack documents into training sequences with a controlled mixture of sources.

Each source is a queue of documents ordered by ``doc_id``, scheduled by deficit round-robin. On each
turn, a queue's deficit grows by its share of one window, the queue emits as many whole tokens as
the deficit covers, and the remainder carries over. Each cycle therefore fills one window in the
target proportions, and every source stays less than one token from its target allocation.

The deficits at any cycle can be computed from the queue totals alone, so blocks of cycles are
packed in parallel, each starting with exactly the deficits that the previous block ends with. The
layout is computed from token counts, and the token ids are attached in a single join.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import batches, frames
from skyledger.llm.tokens import OUTPUT_ID_DTYPE, Vocabulary
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

# Deficits are fixed-point integers at this scale, so every task computes identical values.
_CREDIT_PER_TOKEN = 1 << 64
_PLACEMENT_SCHEMA = "start long, length long, sequence_id long, offset long"
_LAYOUT_SCHEMA = f"row long, pieces array<struct<{_PLACEMENT_SCHEMA}>>"
_DOCUMENT_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"


class _Phase(NamedTuple):
    """A range of cycles with the same active queues, with initial credits and per-cycle quanta."""

    first_cycle: int
    credits: list[int]
    quanta: list[int]

    def credits_at(self, cycle: int) -> list[int]:
        elapsed = cycle - self.first_cycle
        return [
            credit + elapsed * quantum
            for credit, quantum in zip(self.credits, self.quanta)
        ]


class _DeficitRoundRobin:
    """Deficit round-robin scheduler for queues of known length that can start at any cycle."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[Fraction], cycle_tokens: int
    ):
        self._totals = totals
        self._phases: list[_Phase] = []
        cycle, credits = 0, [0] * len(totals)
        while True:
            backlogs = [
                total * _CREDIT_PER_TOKEN - credit
                for total, credit in zip(totals, credits)
            ]
            active_weights = [
                weight if backlog > 0 else 0
                for weight, backlog in zip(weights, backlogs)
            ]
            scale = Fraction(cycle_tokens * _CREDIT_PER_TOKEN) / (
                sum(active_weights) or 1
            )
            phase = _Phase(
                cycle, credits, [ceil(weight * scale) for weight in active_weights]
            )
            self._phases.append(phase)
            if not any(active_weights):
                break
            cycle += min(
                -(-backlog // quantum)
                for backlog, quantum in zip(backlogs, phase.quanta)
                if quantum
            )
            credits = phase.credits_at(cycle)

    def cycle_of(self, queue: int, token_index: int) -> int:
        """Return the cycle in which ``queue`` emits the token at zero-based ``token_index``."""
        min_credit = (token_index + 1) * _CREDIT_PER_TOKEN
        index = (
            bisect_left(
                self._phases, min_credit, key=lambda phase: phase.credits[queue]
            )
            - 1
        )
        phase = self._phases[index]
        return (
            phase.first_cycle
            + (min_credit - phase.credits[queue] - 1) // phase.quanta[queue]
        )

    def turns(self, cycles: range) -> Iterator[tuple[int, int, int, int]]:
        """Yield (queue, first token index, token count, output position) for each turn."""
        credits = self._phase_at(cycles.start).credits_at(cycles.start)
        emitted = [
            min(credit // _CREDIT_PER_TOKEN, total)
            for credit, total in zip(credits, self._totals)
        ]
        deficits = [credit % _CREDIT_PER_TOKEN for credit in credits]
        position = sum(emitted)
        for cycle in cycles:
            for queue, quantum in enumerate(self._phase_at(cycle).quanta):
                quota, deficits[queue] = divmod(
                    deficits[queue] + quantum, _CREDIT_PER_TOKEN
                )
                if count := min(quota, self._totals[queue] - emitted[queue]):
                    yield queue, emitted[queue], count, position
                    emitted[queue] += count
                    position += count

    def _phase_at(self, cycle: int) -> _Phase:
        return self._phases[
            bisect_right(self._phases, cycle, key=lambda p: p.first_cycle) - 1
        ]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    windows_per_cycle: int = 1,
    max_queues: int = 256,
    cycles_per_block: int = 1024,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``window`` tokens.

    Returns one row per piece with ``doc_id``, ``source``, ``doc_tokens``, token ``ids``
    (little-endian uint32), ``start`` and ``length`` within the document, and ``sequence_id`` and
    ``offset``. Every token belongs to exactly one piece, and every sequence but the last is full.

    ``shares`` sets the target proportion of each source; unlisted sources default to their share of
    the corpus. When a source is exhausted, its share is redistributed among the others. Increasing
    ``windows_per_cycle`` produces longer pieces, with proportions maintained over that many
    windows. Listed sources and the ``max_queues`` largest unlisted ones each get a dedicated queue;
    the rest share an overflow queue.

    A null or empty text is encoded as just the end-of-text id, and a long text spans multiple
    sequences. A null or missing ``source`` is treated as a regular source. Duplicate rows are all
    packed; null ids sort first in their queue, and ties on id are broken by a hash of the text.
    Empty input returns no rows. Other columns are ignored. The result is independent of input
    partitioning.
    """
    shares = dict(shares or {})
    if window < 1 or not all(share > 0 for share in shares.values()):
        raise ValueError("The window and all shares must be positive.")
    encoded = materialize(_tokenize_documents(docs, vocabulary))
    queued, totals, weights = _assign_queues(encoded, shares, max_queues)
    scheduler = _DeficitRoundRobin(totals, weights, window * windows_per_cycle)
    sort_keys = ["queue", "doc_id", "tie", "row"]
    doc_offsets = frames.with_exclusive_cumsum(queued, sort_keys, "doc_tokens", "head")
    blocks = _assign_blocks(
        doc_offsets, batches.lengths_to_offsets(totals), scheduler, cycles_per_block
    )
    layout_schema = batches.arrow_schema(_LAYOUT_SCHEMA)

    def plan_block(key: tuple[pa.Scalar, ...], documents: pa.Table) -> pa.Table:
        start = key[0].as_py() * cycles_per_block
        pieces = _plan_pieces(
            documents, scheduler.turns(range(start, start + cycles_per_block)), window
        )
        return pa.table([list(pieces), list(pieces.values())], schema=layout_schema)

    repartitioned = blocks.repartition(shuffle_partitions(docs.sparkSession), "block")
    layout = repartitioned.groupBy("block").applyInArrow(plan_block, _LAYOUT_SCHEMA)
    with_layout = encoded.drop("tie").join(layout, "row")
    schema = f"{_DOCUMENT_SCHEMA}, {_PLACEMENT_SCHEMA}"
    return batches.map_batches(
        with_layout, lambda batch: _explode_pieces(batch, vocabulary.dtype), schema
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``. A short sequence is padded
    to ``window``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, OUTPUT_ID_DTYPE).tobytes())
    ids = rpad(
        unpadded_ids, (padded_length * OUTPUT_ID_DTYPE.itemsize).cast("int"), padding
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return grouped.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


def _tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch):
        ids, offsets = vocabulary.encode(batch["text"])
        passthrough = {name: batch[name] for name in ("doc_id", "source", "tie")}
        return {
            **passthrough,
            "doc_tokens": np.diff(offsets),
            "ids": batches.to_binary_array(ids, offsets),
        }

    source = col("source") if "source" in docs.columns else lit(None)
    rows = docs.select(
        frames.doc_id(), source.cast("string").alias("source"), frames.text_or_empty()
    )
    with_tiebreaker = rows.withColumn("tie", xxhash64("source", "text"))
    encoded = batches.map_batches(
        with_tiebreaker, encode_batch, f"{_DOCUMENT_SCHEMA}, tie long"
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _assign_queues(
    encoded: DataFrame, shares: Mapping[str, float], max_queues: int
) -> tuple[DataFrame, list[int], list[Fraction]]:
    """Assign each document to a ``queue``.

    Returns the documents without their token ids, plus each queue's token count and weight.
    """
    by_source = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    has_share = coalesce(col("source").isin(list(shares)), lit(False))
    ranked = by_source.orderBy(has_share.desc(), desc("tokens"), "source")
    top_sources = ranked.limit(len(shares) + max_queues).collect()
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    overflow_tokens = total_tokens - sum(tokens for _, tokens in top_sources)
    totals = [*(tokens for _, tokens in top_sources), overflow_tokens]
    weights = [
        Fraction(shares.get(name, Fraction(tokens, total_tokens)))
        for name, tokens in top_sources
    ]
    queue_lookup = encoded.sparkSession.createDataFrame(
        [(name, queue) for queue, (name, _) in enumerate(top_sources)],
        "name string, queue int",
    )
    joined = encoded.join(
        broadcast(queue_lookup), col("source").eqNullSafe(col("name")), "left"
    )
    queue = coalesce("queue", lit(len(top_sources))).alias("queue")
    queued = joined.select("row", "doc_id", "tie", "doc_tokens", queue)
    return queued, totals, [*weights, Fraction(overflow_tokens, total_tokens or 1)]


def _assign_blocks(
    doc_offsets: DataFrame,
    queue_starts: np.ndarray,
    scheduler: _DeficitRoundRobin,
    cycles_per_block: int,
) -> DataFrame:
    """Return each document's token range within its queue, with one row per block it spans."""

    def get_block_ids(queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        cycles = map(scheduler.cycle_of, queues.tolist(), token_indices.tolist())
        return np.fromiter(cycles, np.int64) // cycles_per_block

    def compute_ranges(batch: pa.RecordBatch):
        queues = batch["queue"].to_numpy()
        starts = batch["head"].to_numpy() - queue_starts[queues]
        ends = starts + batch["doc_tokens"].to_numpy()
        blocks = {
            "first": get_block_ids(queues, starts),
            "last": get_block_ids(queues, ends - 1),
        }
        return {
            "row": batch["row"],
            "queue": queues,
            "head": starts,
            "tail": ends,
            **blocks,
        }

    ranges = batches.map_batches(
        doc_offsets,
        compute_ranges,
        "row long, queue int, head long, tail long, first long, last long",
    )
    return ranges.withColumn("block", explode(sequence("first", "last"))).drop(
        "first", "last"
    )


def _plan_pieces(
    documents: pa.Table, turns: Iterator[tuple], window: int
) -> dict[int, list[tuple]]:
    """Dequeue each turn's tokens and split them into pieces at document and window boundaries."""
    queues = defaultdict(deque)
    pieces = defaultdict(list)
    for doc in documents.sort_by("head").to_pylist():
        queues[doc["queue"]].append((doc["row"], doc["head"], doc["tail"]))
    for queue, token_index, count, position in turns:
        while count:
            row, doc_start, doc_end = queues[queue][0]
            sequence_id, offset = divmod(position, window)
            length = min(count, doc_end - token_index, window - offset)
            pieces[row].append((token_index - doc_start, length, sequence_id, offset))
            token_index = token_index + length
            position = position + length
            count = count - length
            if token_index == doc_end:
                queues[queue].popleft()
    return pieces


def _explode_pieces(batch: pa.RecordBatch, dtype: np.dtype) -> batches.Columns:
    """Explode documents into one row per piece, each with its slice of the token ids."""
    doc_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
    pieces = batch["pieces"].flatten()
    placements = {
        field.name: pieces.field(field.name).to_numpy() for field in pieces.type
    }
    ids, offsets = batches.flatten_column(batch["ids"], dtype)
    gathered_ids = ids[
        batches.concat_ranges(
            offsets[doc_indices] + placements["start"], placements["length"]
        )
    ]
    piece_tokens = batches.to_binary_array(
        gathered_ids.astype(OUTPUT_ID_DTYPE),
        batches.lengths_to_offsets(placements["length"]),
    )
    passthrough = {
        name: batch[name].take(doc_indices)
        for name in ("doc_id", "source", "doc_tokens")
    }
    return {**passthrough, **placements, "ids": piece_tokens}
