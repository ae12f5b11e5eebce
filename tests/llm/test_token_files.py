"""Token files round-trip token IDs, in full or by document, and reads detect corruption."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from skyledger.llm import queries
from skyledger.llm.seekable import DamagedFile, FrameReader, FrameWriter
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokens import Vocabulary
from tests.llm.corpus import (
    ids_crc32,
    make_documents,
    pack_ids,
    generate_text,
    table,
    encode_text,
)
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_rows,
    collect_sorted_values,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
TEXTS = [generate_text(seed, 50 + seed) for seed in range(40)]
EDGE_CASE_FRAGMENTS = [
    *"aZé×1 $;.,'\n\t!я中 \u0085 ́Σ😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def test_round_trips_all_documents_in_order(spark, corpus_dir):
    actual = sorted(
        collect_rows(queries.token_file_contents(spark, corpus_dir)),
        key=lambda r: r["start"],
    )
    encoded_docs = [
        (row, encode_text(TOKENIZER_FILE, row["text"], 0))
        for row in read_table(corpus_dir, "documents")
    ]
    expected = [
        dict(doc_id=row["doc_id"], n_tokens=len(ids), ids_crc32=ids_crc32(ids))
        for row, ids in encoded_docs
    ]
    assert_same_rows(
        select_columns(actual, "doc_id", "n_tokens", "ids_crc32"), expected
    )
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(r["n_tokens"] for r in actual),
    ][:-1]
    sort_keys = [(row["doc_id"] is None, row["doc_id"] or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


@pytest.fixture
def folder(spark, tmp_path):
    path = tmp_path / "token files"
    write_token_files(
        table(spark, make_documents(TEXTS)),
        str(path),
        Vocabulary(spark, TOKENIZER_FILE, 0),
        2000,
    )
    return path


def test_standard_zstd_reader_decodes_flat_token_array(folder):
    files = sorted((folder / "files").iterdir())
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 3
    assert np.frombuffer(content, "<u2").tolist() == [
        token_id for text in TEXTS for token_id in encode_text(TOKENIZER_FILE, text, 0)
    ]


def test_reads_only_requested_documents_and_ignores_orphan_files(spark, folder):
    # Simulate a corrupt file and an orphan file left by a failed task attempt.
    first_file = min((folder / "files").iterdir())
    first_file.write_bytes(b"\0" * 20 + first_file.read_bytes()[20:])
    (folder / "files" / "0000000-000000-lost.zst").write_bytes(b"half a file")
    requested_df = spark.createDataFrame(
        [(1,), (1,), (2,), (33,), (99,), (None,)], "doc_id long"
    )
    offsets = [
        0,
        *accumulate(len(encode_text(TOKENIZER_FILE, text, 0)) for text in TEXTS),
    ]
    assert collect_sorted_values(
        read_token_files(spark, str(folder), requested_df), "doc_id", "start", "ids"
    ) == [
        (
            doc_id,
            offsets[doc_id],
            pack_ids(encode_text(TOKENIZER_FILE, TEXTS[doc_id], 0)),
        )
        for doc_id in (1, 2, 33)
    ]
    with pytest.raises(Exception, match="DamagedFile"):
        read_token_files(spark, str(folder)).collect()


def test_detects_corrupted_and_truncated_files():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, level=3)
    writer.add(b"stored as it is")
    writer.finish({})
    file_bytes = sink.getvalue().to_pybytes()
    # Deliberately corrupt the payload.
    corrupt_reader = FrameReader(
        pa.BufferReader(file_bytes.replace(b"it is", b"it IS"))
    )
    with pytest.raises(DamagedFile, match="checksum"):
        list(corrupt_reader.frames(np.array([0])))
    for length in (3, len(file_bytes) - 1):
        with pytest.raises(DamagedFile):
            FrameReader(pa.BufferReader(file_bytes[:length]))


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file):
    vocabulary = Vocabulary(spark, file, 7)

    @settings(deadline=None, max_examples=500, database=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(file, text, 7) for text in texts]

    assert_encodings_match()


def test_supports_32_bit_ids_and_tokens_spanning_word_boundaries(spark, tmp_path):
    token_to_id = {"a": 0, ",": 1, "a,": 70_000}
    Tokenizer(models.BPE(token_to_id, [("a", ",")])).save(str(tmp_path / "wide.json"))
    vocabulary = Vocabulary(spark, str(tmp_path / "wide.json"), 5)
    write_token_files(
        table(spark, make_documents(["a,a"])), str(tmp_path / "out"), vocabulary
    )
    tokens_df = read_token_files(spark, str(tmp_path / "out"))
    assert collect_sorted_values(tokens_df, "ids") == [pack_ids([70_000, 0, 5])]
