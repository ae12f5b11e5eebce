"""Build a capture index sorted by URL key and timestamp, using an external merge sort.

Each task sorts its captures, formatted as CDXJ lines, into size-bounded runs and splits the runs
into blocks at shared range boundaries. All blocks of a key range are shuffled to one task, which
merges them with a loser tree. Blocks arrive in the order the merge needs them, so the task holds
one block per run in memory and streams the rest from the shuffle. Boundaries are whole lines, so
even the history of a single URL can be spread across as many ranges as it needs.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    split,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import batches, loser_tree
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

SAMPLES_PER_RANGE = 32

_INDEX_ENTRY_FIELDS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_digest": "string",
    "payload_bytes": "long",
    "file": "string",
    "offset": "long",
    "length": "long",
}
_BLOCKS_SCHEMA = "range int, run long, start long, due string, continues boolean, lines array<string>"
_MERGED_SCHEMA = "range int, place long, url_key string, visit long, line string"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(?P<host>\[[^\]]*\]|[^/?#:]*)"
    r"(?::(?:80|443)(?![^/?#]))?(?P<port>[^/?#]*)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)


def url_key(url: str) -> str:
    """A URL in SURT form, which sorts by domain: ``org,example)/path?a=1&b=2``.

    Case, scheme, user, ``www``, default ports, a last slash, the fragment and the order of the
    parameters make no difference.
    """
    parts = _URL_PATTERN.match(
        re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02x}", url).lower()
    )
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return f"{host}{parts['port']}){parts['path'].rstrip('/') or '/'}{query and '?'}{query}"


def build_capture_histories(
    records_df: DataFrame, run_bytes: int = 64 << 20, block_lines: int = 64
) -> DataFrame:
    """Index the rows of ``read_archives`` by URL key and timestamp, dropping their payloads.

    Adds ``url_key``, ``timestamp`` (14 digits, UTC), ``position`` (0-based, across the index),
    ``visit`` (1-based, within the URL's history) and the CDXJ ``line``. Captures of the same URL in
    the same second are ordered by the rest of their line. Duplicate rows each get a position, a
    null URL or timestamp is treated as empty, and empty input returns no rows. Other columns are
    ignored.
    """
    num_ranges = shuffle_partitions(records_df.sparkSession)
    entries_df = records_df.select("captured_at", *_INDEX_ENTRY_FIELDS)
    lines_df = materialize(
        batches.map_batches(entries_df, _format_index_lines, "line string")
    )
    sample_df = lines_df.orderBy(xxhash64("line")).limit(SAMPLES_PER_RANGE * num_ranges)
    samples = sorted(row.line for row in sample_df.collect())
    boundaries = [
        samples[len(samples) * i // num_ranges] for i in range(1, num_ranges) if samples
    ]

    def sort_runs(rows: batches.Batches):
        unsorted_lines = chain.from_iterable(
            batch["line"].to_pylist() for batch in rows
        )
        for run_index, run in enumerate(
            batches.batch_by_size(unsorted_lines, len, run_bytes)
        ):
            run_id = batches.get_partition_id() << 32 | run_index
            yield batches.as_columns(
                list(
                    _split_run_into_blocks(run_id, sorted(run), boundaries, block_lines)
                )
            )

    blocks_df = batches.map_partitions(lines_df, sort_runs, _BLOCKS_SCHEMA)
    partitioned_df = blocks_df.repartitionById(num_ranges, "range")
    sorted_blocks_df = partitioned_df.sortWithinPartitions(
        "range", "due", "run", "start"
    )
    merged_df = materialize(
        batches.map_partitions(sorted_blocks_df, _merge_ranges, _MERGED_SCHEMA)
    )

    fields = split("line", " ", 3)
    entry = from_json(
        fields[2],
        ", ".join(f"{name} {dtype}" for name, dtype in _INDEX_ENTRY_FIELDS.items()),
    )
    visit_offset = when(
        col("url_key") == col("carried_key"), col("carried_visits")
    ).otherwise(0)
    indexed_df = merged_df.join(
        broadcast(_compute_range_offsets(merged_df)), "range"
    ).select(
        (col("first_position") + col("place")).alias("position"),
        "url_key",
        fields[1].alias("timestamp"),
        (visit_offset + col("visit")).alias("visit"),
        "line",
        entry.alias("entry"),
    )
    return indexed_df.select("*", "entry.*").drop("entry")


def _format_index_lines(batch) -> batches.Columns:
    def format_line(captured_at: str | None, **entry) -> str:
        timestamp = re.sub(r"\D", "", captured_at or "")[:14]
        return f"{url_key(entry['url'] or '')} {timestamp} {json.dumps(entry)}"

    return {"line": [format_line(**row) for row in batch.to_pylist()]}


def _split_run_into_blocks(
    run_id: int, run: list[str], boundaries: list[str], block_size: int
) -> Iterator[dict]:
    """Split a sorted run into blocks. The merge needs a block after emitting its ``due`` line."""
    offsets = [0, *(bisect_left(run, boundary) for boundary in boundaries), len(run)]
    for range_id, (low, high) in enumerate(pairwise(offsets)):
        for start in range(low, high, block_size):
            yield {
                "range": range_id,
                "run": run_id,
                "due": run[start - 1] if start > low else None,
                "continues": start + block_size < high,
                "lines": run[start : min(start + block_size, high)],
                "start": start,
            }


def _merge_ranges(rows: batches.Batches) -> Iterator[batches.Columns]:
    blocks = chain.from_iterable(batch.to_pylist() for batch in rows)
    for range_id, range_blocks in groupby(blocks, itemgetter("range")):
        numbered_rows = _number_lines(
            range_id, loser_tree.merge_sorted_runs(_open_runs(range_blocks))
        )
        row_batches = batches.batch_by_size(
            numbered_rows, lambda row: len(row["line"]), batches.BATCH_BYTES
        )
        yield from map(batches.as_columns, row_batches)


def _open_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Return one line iterator per run, all reading from a shared block stream.

    When an iterator exhausts a block, its next block must be at the head of the stream.
    """
    first_blocks, block = [], next(blocks, None)
    while block and block["due"] is None:
        first_blocks.append(block)
        block = next(blocks, None)
    remaining_blocks = chain([block], blocks)

    def read_run(current_block: dict) -> Iterator[str]:
        yield from current_block["lines"]
        while current_block["continues"]:
            current_block = next(remaining_blocks)
            yield from current_block["lines"]

    return [read_run(first_block) for first_block in first_blocks]


def _number_lines(range_id: int, lines: Iterator[str]) -> Iterator[dict]:
    previous_key, visit = None, 0
    for position, line in enumerate(lines):
        key = line.partition(" ")[0]
        previous_key, visit = key, visit + 1 if key == previous_key else 1
        yield {
            "range": range_id,
            "place": position,
            "url_key": key,
            "visit": visit,
            "line": line,
        }


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's start position and the URL key and visit count carried over into it."""
    last_row = F.max(struct("place", "url_key", "visit"))
    offsets, position, key, visits = [], 0, None, 0
    for range_id, end in sorted(merged_df.groupBy("range").agg(last_row).collect()):
        offsets.append((range_id, position, key, visits))
        position += end.place + 1
        key, visits = end.url_key, end.visit + (visits if end.url_key == key else 0)
    schema = "range int, first_position long, carried_key string, carried_visits long"
    return merged_df.sparkSession.createDataFrame(offsets, schema)
