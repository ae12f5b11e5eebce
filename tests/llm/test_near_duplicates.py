"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import near_duplicates, order_minhash, queries
from skyledger.llm.classes import find_connected_components
from skyledger.llm.order_minhash import OrderMinHash, has_alignment
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    make_documents,
    generate_text,
    table,
    words,
)
from tests.support import assert_same_rows, read_table, collect_sorted_values


def lcs_length(a, b) -> int:
    """Return the longest common subsequence length using bit-parallel dynamic programming."""
    positions = defaultdict(list)
    for position, item in enumerate(a):
        positions[item].append(position)
    row = mask = (1 << len(a)) - 1
    for item in b:
        matched = row & sum(1 << position for position in positions[item])
        row = ((row + matched) | (row - matched)) & mask
    return len(a) - row.bit_count()


def brute_force(rows: list[dict]) -> list[dict]:
    shingles = {}
    for text in {row["text"] or "" for row in rows}:
        tokens = words(text)
        starts = range(max(len(tokens) - 4, min(len(tokens), 1)))
        shingles[text] = [hash(tuple(tokens[start : start + 5])) for start in starts]
    shingle_sets = {text: set(items) for text, items in shingles.items()}
    clusters = {text: {text} for text in shingles}
    for a, b in combinations(shingles, 2):
        total = len(shingles[a]) + len(shingles[b])
        if (
            shingle_sets[a] & shingle_sets[b]
            and 9 * min(len(shingles[a]), len(shingles[b])) >= 4 * total
        ):
            if 9 * lcs_length(shingles[a], shingles[b]) >= 4 * total:
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    expected = []
    for row in rows:
        ids = [
            other["doc_id"]
            for other in rows
            if (other["text"] or "") in clusters[row["text"] or ""]
        ]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.append(
            dict(doc_id=row["doc_id"], class_id=min_id, class_size=len(ids))
        )
    return expected


def test_clusters_match_brute_force(spark, corpus_dir):
    result_df = queries.near_duplicate_classes(spark, corpus_dir).drop("kept")
    assert_same_rows(result_df, brute_force(read_table(corpus_dir, "documents")))


def test_clusters_large_mixed_group_without_all_pairs_comparison(
    spark, nothing_is_small
):
    rng = random.Random(1)
    base = generate_text(1, 150)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 9)), f"v{n}x")
        for n in range(300)
    ]
    texts += [replace_words(text, {rng.randrange(150)}, "again") for text in texts[:60]]
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    with patch.object(near_duplicates, "_verified", count_and_verify):
        result_df = near_duplicates.cluster_near_duplicates(
            table(spark, make_documents(texts))
        )
    assert_same_rows(result_df, brute_force(make_documents(texts)))
    assert min(pair_counts) > 0 and sum(pair_counts) < 20 * len(texts)


def test_similarity_is_order_sensitive_with_exact_threshold(spark):
    base = generate_text(1, 49)
    halves = generate_text(2, 100), generate_text(3, 100)
    shorter = generate_text(4, 48)
    texts = [base, replace_words(base, {20}), shorter, replace_words(shorter, {20})]
    texts += [" ".join(halves), " ".join(reversed(halves)), " ".join(halves).upper()]
    result_df = near_duplicates.cluster_near_duplicates(
        table(spark, make_documents(texts))
    )
    assert [
        class_id
        for _, class_id in collect_sorted_values(result_df, "doc_id", "class_id")
    ] == [0, 0, 2, 3, 4, 5, 4]


def test_deduplication_keeps_one_row_per_cluster(spark, odd_corpus):
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_counts = Counter(row["doc_id"] for row in EDGE_CASE_DOCUMENTS) - Counter(
        collect_sorted_values(deduplicated_df, "doc_id")
    )
    assert dropped_counts == {2: 1, 8: 1, 2**63 - 1: 1, 20: 2}


def test_bucket_collision_rate_reflects_similarity_and_order():
    minhash = OrderMinHash(tables=600)
    base = generate_text(1, 454)
    blocks = [generate_text(seed, 300) for seed in range(8)]

    def compute_collision_rate(*texts: str) -> float:
        a, b = map(minhash.buckets, minhash.shingles(pa.array(texts)))
        return (a == b).mean()

    assert (
        abs(
            compute_collision_rate(base, replace_words(base, range(10, 410, 40)))
            - 0.8**4
        )
        < 0.07
    )
    assert compute_collision_rate(" ".join(blocks), " ".join(reversed(blocks))) < 0.02
    assert compute_collision_rate("a b c d e " * 5, "a b c d e " * 50) < 0.02


@settings(deadline=None, max_examples=300, database=None)
@given(*[st.lists(st.integers(0, 4), min_size=1, max_size=40)] * 2)
def test_banded_alignment_matches_full_lcs(a, b):
    max_length = lcs_length(a, b)
    sequences = np.array(a, np.uint64), np.array(b, np.uint64)
    with patch.object(order_minhash, "_FIRST_BAND", 1):
        assert has_alignment(*sequences, max_length) and not has_alignment(
            *sequences, max_length + 1
        )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(401, 600), 400)
