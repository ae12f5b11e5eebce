"""The corpus pipeline applies each filtering stage and packs the remaining documents."""

import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.sources import scratch
from tests.llm.corpus import (
    BENCHMARK_TEXT,
    make_document,
    replace_words,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import collect_rows, collect_sorted_values


def test_drops_bad_documents_and_packs_clean_ones(spark, tmp_path):
    clean_texts = [generate_text(seed, 120) for seed in range(30)]
    # The junk text and the credential are synthetic test data.
    text_with_secret = (
        f"{generate_text(40, 60)} password: made-up-1234 {generate_text(41, 60)}"
    )
    junk_text, contaminated_text = (
        generate_text(42, 60).replace(" ", "### "),
        f"{BENCHMARK_TEXT} {generate_text(43, 99)}",
    )
    bad_texts = [
        junk_text,
        clean_texts[0],
        replace_words(clean_texts[1], {50}),
        contaminated_text,
    ]
    docs = make_documents([*clean_texts, text_with_secret, *bad_texts])
    input_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[dict(item_id=1, text=BENCHMARK_TEXT)]
    )
    expected = [
        *make_documents(clean_texts),
        make_document(30, text_with_secret.replace("made-up-1234", "[REDACTED]")),
    ]
    assert_valid_packing(collect_rows(corpus_pipeline.run(spark, input_dir)), expected)


def test_every_stage_handles_edge_case_rows(spark, odd_corpus, tmp_path):
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    ids_by_stage = {}
    for name, stage in filter_stages:
        stage(spark, docs_df, odd_corpus).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.schema == docs_df.schema
        docs_df, ids_by_stage[name] = filtered_df, collect_sorted_values(
            filtered_df, "doc_id"
        )
    min_long, max_long = -(2**63), 2**63 - 1
    assert ids_by_stage == {
        "quality_rules": [
            None,
            None,
            min_long,
            7,
            8,
            20,
            20,
            20,
            21,
            21,
            30,
            32,
            max_long,
        ],
        "near_dedup": [None, None, min_long, 7, 20, 21, 21, 30, 32],
        "decontamination": [None, min_long, 7, 20, 21, 30, 32],
        "secret_scan": [None, min_long, 7, 20, 21, 30, 32],
    }
    assert_valid_packing(
        collect_rows(pack_stage(spark, docs_df, odd_corpus)), collect_rows(docs_df)
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    "name, staying", [("near_dedup", [0, 2]), ("decontamination", [0, 1])]
)
def test_stage_cleans_up_unreferenced_scratch_files(
    spark, tmp_path, monkeypatch, name, staying
):
    docs = make_documents(
        [
            generate_text(1, 120),
            generate_text(1, 120),
            f"{BENCHMARK_TEXT} {generate_text(2, 99)}",
        ]
    )
    input_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[dict(item_id=1, text=BENCHMARK_TEXT)]
    )
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(scratch_dir))
    stage = dict(corpus_pipeline.STAGES)[name]
    filtered_df = stage(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )
    assert {path.as_uri() for path in scratch_dir.rglob("*.parquet")} <= set(
        filtered_df.inputFiles()
    )
    assert collect_sorted_values(filtered_df, "doc_id") == staying
