"""Test license mentions against brute force, and fuzzy notice matching with required phrases."""

import pytest

from skyledger.llm import queries
from skyledger.llm.license_notices import NOTICES, Notice
from skyledger.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents, generate_text, table, words
from tests.support import (
    assert_same_rows,
    select_columns,
    read_table,
    collect_rows,
    collect_sorted_values,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(row: dict) -> dict:
    tokens = words(row["text"])
    mentions = {
        start: label
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    positions = dict(
        first_word=min(mentions, default=None), last_word=max(mentions, default=None)
    )
    labels = ",".join(sorted(set(mentions.values())))
    return dict(
        doc_id=row["doc_id"],
        n_words=len(tokens),
        n_base=len(mentions),
        **positions,
        base_labels=labels,
    )


def scan_license_labels(spark, texts, **options) -> list[list[str]]:
    scanned_df = scan_licenses(
        table(spark, make_documents(texts)).coalesce(1), **options
    )
    return [
        row.label
        for row in scanned_df.orderBy("doc_id").select("notices.label").collect()
    ]


def test_mentions_match_brute_force(spark, corpus_dir):
    result_df = queries.license_labels(spark, corpus_dir)
    actual = collect_rows(result_df)
    base_columns = result_df.drop("labels", "score").columns
    assert_same_rows(
        select_columns(actual, *base_columns),
        list(map(brute_force, read_table(corpus_dir, "documents"))),
    )
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, n % 3 * 20)} {notice.text} {generate_text(n, n % 2 * 9)}"
        for n, notice in enumerate(NOTICES)
    ]
    assert scan_license_labels(spark, texts) == [[notice.label] for notice in NOTICES]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    mit_text = next(
        notice.text for notice in NOTICES if notice.text.startswith("Permission is")
    )
    cases = {
        mit_text.replace("a copy", "one or more copies").replace(" ", "\n * "): ["mit"],
        mit_text.replace("hereby granted", "not granted"): [],
        "Permission is hereby granted to park without restriction.": [],
        " ".join(reversed(mit_text.split())): [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Under the MIT License, or under the Apache License (v. 2.0).": [
            "mit",
            "apache-2.0",
        ],
        "Released under the MIT": [],
        "License": [],
    }
    assert scan_license_labels(spark, cases) == list(cases.values())


def test_rare_words_have_higher_weight_than_common_words(spark):
    notice = Notice("own", "zorblat terms apply always", ("terms apply",))
    texts = ["zorblat terms apply", "terms apply always", *["always terms"] * 200]
    assert scan_license_labels(spark, texts, notices=[notice])[:2] == [["own"], []]


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="not part"):
        scan_license_labels(
            spark, ["text"], notices=[Notice("own", "some terms", ("other terms",))]
        )
