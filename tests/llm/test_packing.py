"""Test that sequence packing preserves every token and matches sequential deficit round-robin."""

from collections import Counter, defaultdict, deque
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.packing import assemble_sequences, pack_documents
from skyledger.llm.tokens import Vocabulary
from tests.llm.corpus import make_document, ids_crc32, generate_text, table, encode_text
from tests.support import read_table, collect_rows, collect_sorted_values

TOKENIZER_FILE = "word_bpe_49k.json"
MIXED_SOURCE_DOCUMENTS = [
    make_document(n, generate_text(n, 5 + 7 * n % 90), "aaabbc"[n % 6])
    for n in range(90)
]


def assert_valid_packing(
    pieces: list[dict], docs: list[dict], window: int = 2048
) -> None:
    """Assert that each token is in exactly one piece and the pieces fill sequences without gaps."""
    remaining_tokens = Counter()
    token_ids_by_doc = defaultdict(list)
    for doc in docs:
        ids = encode_text(TOKENIZER_FILE, doc["text"], 1)
        token_ids_by_doc[doc["doc_id"], len(ids)].append(ids)
        remaining_tokens.update((doc["doc_id"], len(ids), i) for i in range(len(ids)))
    position = 0
    for piece in sorted(pieces, key=itemgetter("sequence_id", "offset")):
        assert divmod(position, window) == (piece["sequence_id"], piece["offset"])
        assert 0 < piece["length"] <= window - piece["offset"]
        position += piece["length"]
        doc_key = piece["doc_id"], piece["doc_tokens"]
        span = piece["start"], piece["start"] + piece["length"]
        assert piece["ids_crc32"] in [
            ids_crc32(ids[slice(*span)]) for ids in token_ids_by_doc[doc_key]
        ]
        remaining_tokens.subtract((*doc_key, i) for i in range(*span))
    assert not any(remaining_tokens.values())


def round_robin(docs: list[dict], weights: dict[str, int], window: int) -> list[int]:
    queues = defaultdict(deque)
    for doc in docs:
        queues[doc["source"]].extend(encode_text(TOKENIZER_FILE, doc["text"], 1))
    order = sorted(queues, key=lambda source: -len(queues[source]))
    deficits = dict.fromkeys(order, Fraction(0))
    stream = []
    while active := [source for source in order if queues[source]]:
        for source in active:
            deficits[source] += Fraction(
                window * weights[source], sum(map(weights.get, active))
            )
            while deficits[source] >= 1 and queues[source]:
                stream.append(queues[source].popleft())
                deficits[source] -= 1
    return stream


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, TOKENIZER_FILE, 1)


def test_every_token_is_packed_once(spark, corpus_dir):
    assert_valid_packing(
        collect_rows(queries.packed_pieces(spark, corpus_dir)),
        read_table(corpus_dir, "documents"),
    )


@pytest.mark.parametrize("cycles_per_block, partitions", [(3, 7), (1000, 1)])
def test_deficits_carry_across_windows_and_blocks(
    spark, vocabulary, cycles_per_block, partitions
):
    weights = dict(a=2, b=1, c=4)
    docs_df = table(spark, MIXED_SOURCE_DOCUMENTS).repartition(partitions)
    pieces_df = pack_documents(
        docs_df, vocabulary, 50, weights, cycles_per_block=cycles_per_block
    )
    sequences = collect_sorted_values(
        assemble_sequences(pieces_df, 50), "sequence_id", "n_tokens", "ids"
    )
    stream = [
        i
        for _, n_tokens, ids in sequences
        for i in np.frombuffer(ids, "<u4")[:n_tokens].tolist()
    ]
    assert stream == round_robin(MIXED_SOURCE_DOCUMENTS, weights, 50)


def test_windows_match_corpus_source_distribution(spark, vocabulary):
    pieces_pdf = pack_documents(
        table(spark, MIXED_SOURCE_DOCUMENTS), vocabulary, 128
    ).toPandas()
    token_counts = pieces_pdf.pivot_table("length", "sequence_id", "source", "sum")
    assert (
        token_counts.iloc[:-1] - 128 * token_counts.sum() / token_counts.sum().sum()
    ).abs().max().max() < 3


def test_small_sources_share_queue_without_token_loss(spark, vocabulary):
    docs = [doc | {"source": f"site{doc['doc_id']}"} for doc in MIXED_SOURCE_DOCUMENTS]
    pieces_df = pack_documents(
        table(spark, docs), vocabulary, 64, max_queues=2, windows_per_cycle=4
    )
    assert_valid_packing(
        collect_rows(pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32")), docs, 64
    )


def test_pads_short_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 3, b"abcd" * 3), (1, 0, 4, b"abcd" * 4)]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    padded = collect_sorted_values(
        assemble_sequences(pieces_df, 8, pad_id=9), "sequence_id", "ids"
    )
    assert padded == [(0, b"abcd" * 3 + b"\x09\0\0\0" * 5), (1, b"abcd" * 4)]
