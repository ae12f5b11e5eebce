"""Test positional index search against a brute-force n-gram scan."""

import random
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import decontamination, queries
from skyledger.llm.postings import PostingIndex
from skyledger.llm.words import split_words
from tests.llm.corpus import (
    BENCHMARK_TEXT,
    make_documents,
    generate_text,
    sha256,
    table,
    words,
)
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_rows,
    collect_sorted_values,
)


def brute_force(
    docs: list[dict], items: list[dict], ngram_size: int = 13
) -> list[dict]:
    ngram_index = defaultdict(set)
    for item in items:
        tokens = words(item["text"])
        for start in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngram_index[tuple(tokens[start : start + ngram_size])].add(item["item_id"])
    lengths, expected = set(map(len, ngram_index)), []
    for doc in docs:
        tokens = words(doc["text"])
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        counts = dict(
            n_words=len(tokens), n_hit=len(hit_positions), n_items=len(matched_ids)
        )
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        expected.append(
            doc | counts | dict(items_sha256=digest, contaminated=is_contaminated)
        )
    return expected


def make_benchmark_df(spark, texts):
    return table(
        spark, [dict(item_id=n, text=text) for n, text in enumerate(texts)], "benchmark"
    )


def test_hits_match_brute_force(spark, corpus_dir):
    result_df = queries.benchmark_contamination(spark, corpus_dir).drop("n_near")
    expected = brute_force(
        read_table(corpus_dir, "documents"), read_table(corpus_dir, "benchmark")
    )
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_search_handles_common_words_across_segments_and_query_blocks(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    query_texts = [
        " ".join(rng.choices("abc", k=length)) for length in (3, 5, 6, 9, 12)
    ]
    index = PostingIndex.build(
        table(spark, make_documents(texts)).repartition(5), str(tmp_path / "index")
    )
    spans_df = index.search(make_benchmark_df(spark, query_texts), 5, block_bytes=60)
    spans = collect_rows(spans_df.join(index.documents(), ["segment", "document"]))
    hit_positions = defaultdict(set)
    for span in spans:
        hit_positions[span["doc_id"]].update(
            range(span["first_word"], span["end_word"])
        )
    expected = brute_force(
        make_documents(texts), collect_rows(make_benchmark_df(spark, query_texts)), 5
    )
    assert [len(hit_positions[row["doc_id"]]) for row in expected] == [
        row["n_hit"] for row in expected
    ]


def test_proximity_search_allows_slop_but_requires_word_order(spark, tmp_path):
    texts = [
        "x a b c d",
        "a x b c x d",
        "a x b x c x d",
        "b a c d",
        "a b",
        "c d",
        "a a b b c d",
    ]
    PostingIndex.build(
        table(spark, make_documents(texts)).coalesce(1), str(tmp_path / "index")
    )
    index = PostingIndex(spark, str(tmp_path / "index"))
    spans_df = index.search(make_benchmark_df(spark, ["A, b c d"]), window=4, slop=2)
    doc_spans_df = spans_df.join(index.documents(), ["segment", "document"])
    assert collect_sorted_values(
        doc_spans_df, "doc_id", "first_word", "end_word", "exact"
    ) == [
        (0, 1, 5, True),
        (1, 0, 6, False),
        (6, 1, 6, False),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = " ".join(BENCHMARK_TEXT.split()[:13])
    texts = [
        f"{generate_text(1, 247)} {passage}",
        f"{generate_text(2, 248)} {passage}",
        passage.rpartition(" ")[0],
    ]
    clean_df = decontamination.drop_contaminated(
        table(spark, make_documents(texts)), make_benchmark_df(spark, [BENCHMARK_TEXT])
    )
    assert collect_sorted_values(clean_df, "doc_id") == [1, 2]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark, odd_corpus):
    table_names = ("documents", "benchmark")
    clean_df = decontamination.drop_contaminated(
        *(queries.read_table(spark, odd_corpus, n) for n in table_names)
    )
    reference_rows = brute_force(
        *(read_table(odd_corpus, name) for name in table_names)
    )
    row_pairs = zip(read_table(odd_corpus, "documents"), reference_rows)
    assert_same_rows(
        clean_df, [row for row, reference in row_pairs if not reference["contaminated"]]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=1))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    batch = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [word.decode() for word in batch.vocabulary.take(batch.codes).to_pylist()]
    assert [
        decoded[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])
    ] == list(map(words, texts))
