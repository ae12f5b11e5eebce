"""Queries that run each corpus operator on a folder of tables with its production parameters.

The folder contains the ``documents``, ``benchmark`` and ``pages`` Parquet tables. For large
outputs, such as token ids or spans, the query returns a digest that can be used to audit them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from skyledger.functions.evaluation import repartition_if_needed
from skyledger.llm import (
    capture_index,
    decontamination,
    licenses,
    main_text,
    near_duplicates,
    packing,
    quality,
    secrets,
    sharding,
    token_files,
    warc,
)
from skyledger.llm.tokens import Vocabulary
from skyledger.queries.support import SNAPSHOT_TIME
from skyledger.sources.inputs import input_path
from skyledger.sources.scratch import create_scratch_folder

SHARDS = 8
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences; return each piece with its token ids and checksum."""
    vocabulary = Vocabulary(docs.sparkSession, "word_bpe_49k.json", end_id=1)
    pieces_df = packing.pack_documents(docs, vocabulary, SEQUENCE_TOKENS)
    piece_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces_df.select(*piece_cols, "sequence_id", "offset", "source", "ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    docs = repartition_if_needed(read_table(spark, data_dir, "documents"))
    clusters_df = near_duplicates.cluster_near_duplicates(docs)
    return clusters_df.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    index = decontamination.build_temporary_index(
        repartition_if_needed(read_table(spark, data_dir, "documents"))
    )
    contamination_df = decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        "n_near",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document."""
    scratch_dir = create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary(spark, "byte_bpe_50k.json", end_id=0)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), scratch_dir, vocabulary
    )
    tokens_df = token_files.read_token_files(spark, scratch_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence mentions (``base``), notices and best match score."""
    scanned_df = licenses.scan_licenses(
        repartition_if_needed(read_table(spark, data_dir, "documents"))
    )
    matches = concat("mentions", "notices")
    return scanned_df.select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        _join_sorted_distinct(col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(matches["label"]).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and build each URL's capture history."""
    scratch_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), scratch_dir, SNAPSHOT_TIME
    )
    histories_df = capture_index.build_capture_histories(
        warc.read_archives(spark, scratch_dir)
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return histories_df.select(
        *record_cols, "url_key", "timestamp", "position", "visit"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size."""
    return sharding.shard_documents(
        read_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences that preserve the corpus mix."""
    return build_packed_pieces(
        repartition_if_needed(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the ``base`` kinds."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        span_strings = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(span_strings, ",")

    return secrets.scan_secrets(
        repartition_if_needed(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, filter decision and posterior quality score."""
    scored_df, _ = quality.score_quality(read_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from page markup."""
    pages_df = read_table(spark, data_dir, "pages")
    model = main_text.train_extractor(main_text.label_by_markup(pages_df))
    extracted_df = main_text.extract_main_text(repartition_if_needed(pages_df), model)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _join_sorted_distinct(array_col: Column) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
