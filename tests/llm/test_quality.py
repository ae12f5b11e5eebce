"""Text metrics are exact, and the label model estimates rule accuracies without labeled data."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit, regexp_count

from skyledger.llm import quality, queries
from tests.llm.corpus import make_documents, generate_text, table, write_corpus
from tests.support import (
    assert_same_rows,
    get_query_plan,
    read_table,
    collect_rows,
    collect_sorted_values,
)


def brute_force(row: dict) -> dict:
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return dict(
        doc_id=row["doc_id"],
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        base_failed=len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_brute_force(spark, corpus_dir):
    scored_df = queries.quality_verdicts(spark, corpus_dir)
    expected = list(map(brute_force, read_table(corpus_dir, "documents")))
    assert_same_rows(scored_df.drop("kept", "quality"), expected)
    assert scored_df.where(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_overlapping_repeats_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    docs = make_documents(
        " ".join(rng.choices(["a", "b", "a\n"], k=length % 70)) for length in range(300)
    )
    scored_df = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(scored_df.drop("kept", "quality"), list(map(brute_force, docs)))


def test_outline_counts_match_full_text_counts(spark):
    rng = random.Random(5)
    fragments = [*"aaa    éж𝐚ABÉ文7#|!?.。́ \t\n\v\f\r", "ab cd", "XY"]
    texts = ["".join(rng.choices(fragments, k=length % 60)) for length in range(2000)]
    texts += ["a" + " " * 200_000 + "!", "é𝐚 b" * 100_000]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = quality._OUTLINE_COUNT_PATTERNS | {
        "n_words": r"\S+",
        "n_letters": r"[\p{L}\p{M}]",
    }
    count_columns = (
        regexp_count("text", lit(regex)).alias(name) for name, regex in patterns.items()
    )
    scored_df, _ = quality.score_quality(docs_df)
    assert_same_rows(
        scored_df.select("doc_id", *patterns),
        collect_rows(docs_df.select("doc_id", *count_columns)),
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    predictions = collect_rows(
        queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.85, 0.55)

    def sample_vote(label: int, accuracy: float) -> int:
        return 0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label

    labels = rng.choices((1, -1), (0.7, 0.3), k=30_000)
    model = quality.fit_label_model(
        Counter(
            tuple(sample_vote(label, accuracy) for accuracy in accuracies)
            for label in labels
        ),
        4,
    )
    assert abs(model.good_share - 0.7) < 0.02
    for estimates in (model.accuracy_on_good, model.accuracy_on_bad):
        assert all(
            abs(estimate - expected) < 0.03
            for estimate, expected in zip(estimates, accuracies)
        )
    posteriors = (
        model.posterior(lit(votes)) for votes in ([1, 0, 0, -1], [-1, 0, 0, 1])
    )
    reliable_positive_score, reliable_negative_score = (
        spark.range(1).select(*posteriors).first()
    )
    assert reliable_positive_score > 0.9 and reliable_negative_score < 0.2


def test_keeps_all_clean_documents_and_drops_heavily_duplicated_junk(spark):
    clean_texts = [generate_text(seed, 20 + seed) for seed in range(150)]
    # The junk texts are synthetic test data.
    junk_texts = [
        generate_text(1, 60).upper().replace(" ", "!! "),
        generate_text(2, 60).replace(" ", " | "),
    ]
    junk_texts.append("".join(f"{word} " * 7 for word in generate_text(3, 8).split()))
    for texts in (clean_texts, clean_texts + junk_texts * 200):
        assert collect_sorted_values(
            quality.filter_by_quality(table(spark, make_documents(texts))), "doc_id"
        ) == list(range(150))


def test_text_metrics_use_no_udfs_or_shuffles(spark, sample_dir):
    plan = get_query_plan(
        quality._compute_text_metrics(
            queries.read_table(spark, sample_dir, "documents")
        )
    )
    assert not re.search("Python|Arrow|Pandas|RDD|Exchange", plan)
