"""Read and write token ids as seekable zstd files, with one frame per document.

Decompressing and concatenating the files in name order yields the corpus as a flat array of token
ids, stored as uint16 if the vocabulary fits. Each file's header lists its document ids.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, collect_list, sort_array, xxhash64

from skyledger.llm import frames, task_files
from skyledger.llm.batches import (
    BATCH_BYTES,
    Batches,
    as_columns,
    batch_by_size,
    map_partitions,
)
from skyledger.llm.seekable import FrameReader, FrameWriter
from skyledger.llm.tokens import OUTPUT_ID_DTYPE, Vocabulary
from skyledger.session import shuffle_partitions

_MANIFEST_SCHEMA = "doc_id long, file string, frame int, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    file_bytes: int = 128 << 20,
    level: int = 3,
) -> None:
    """Tokenize ``text`` and write the token ids to a new directory in ascending ``doc_id`` order.

    Null or empty text yields only the end-of-document id. Documents are never split across frames
    or deduplicated. Ties on ``doc_id`` are broken by a hash of the text, and null ids sort last.
    Empty input produces no token files. Other columns are ignored.
    """
    directory = task_files.qualify_path(docs_df.sparkSession, path)

    def encode_documents(batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            token_ids, offsets = vocabulary.encode(batch["text"])
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets)
            ):
                yield doc_id, token_ids[start:end]

    def write_partition(batches: Batches):
        documents = encode_documents(batches)
        for file_index, first_doc in enumerate(documents):
            file_name = task_files.new_file_name(file_index, ".zst")
            doc_ids = []
            token_counts = []
            with task_files.create(directory, file_name) as file:
                writer = FrameWriter(file, level)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(token_ids.tobytes())
                    doc_ids.append(doc_id)
                    token_counts.append(len(token_ids))
                    if writer.size >= file_bytes:
                        break
                writer.finish({"dtype": vocabulary.dtype.str, "doc_ids": doc_ids})
            locations = {
                "file": [file_name] * len(token_counts),
                "frame": range(len(token_counts)),
            }
            yield {"doc_id": doc_ids, "n_tokens": token_counts, **locations}

    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    keyed_df = docs_df.select(frames.doc_id(), frames.text_or_empty()).withColumn(
        "tie", xxhash64("text")
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    task_files.commit_manifest(
        map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA), directory
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read tokenized documents, optionally filtered to the ``doc_id`` values in ``doc_ids_df``.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Only the requested frames are read and decompressed. A
    frame checksum mismatch fails the job. Unknown or null ids in ``doc_ids_df`` are ignored.
    """
    directory = task_files.qualify_path(spark, path)
    manifest_df = task_files.read_manifest(spark, directory, _MANIFEST_SCHEMA)
    file_totals_df = manifest_df.groupBy("file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    base_offset = frames.exclusive_cumsum("n_tokens", Window.orderBy("file"))
    files_df = file_totals_df.select("file", base_offset.alias("base"))
    if doc_ids_df is not None:
        matched_df = manifest_df.join(
            doc_ids_df.select(frames.doc_id()).distinct(), "doc_id", "left_semi"
        )
        frames_df = matched_df.groupBy("file").agg(
            sort_array(collect_list("frame")).alias("numbers")
        )
        files_df = files_df.join(frames_df, "file")

    def read_partition(batches: Batches):
        requests = chain.from_iterable(batch.to_pylist() for batch in batches)
        documents = chain.from_iterable(
            _read_file(directory, **request) for request in requests
        )
        return map(
            as_columns,
            batch_by_size(documents, lambda row: len(row["ids"]) + 256, BATCH_BYTES),
        )

    return map_partitions(
        files_df.repartition(shuffle_partitions(spark)),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


def _read_file(
    directory: str, file: str, base: int, numbers: list | None = None
) -> Iterator[dict]:
    with task_files.open_existing(directory, file) as input_file:
        reader = FrameReader(input_file)
        doc_ids = reader.header["doc_ids"]
        dtype = np.dtype(reader.header["dtype"])
        token_offsets = (base + reader.plain_bounds // dtype.itemsize).tolist()
        for frame_index, content in reader.frames(
            np.array(numbers or range(len(doc_ids)))
        ):
            token_ids = np.frombuffer(content, dtype).astype(OUTPUT_ID_DTYPE)
            yield {
                "doc_id": doc_ids[frame_index],
                "start": token_offsets[frame_index],
                "n_tokens": len(token_ids),
                "ids": token_ids.tobytes(),
            }
