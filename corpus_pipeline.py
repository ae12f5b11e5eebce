"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last preserve the schema of ``docs``. See
each stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.evaluation import repartition_if_needed
from skyledger.llm import decontamination, near_duplicates, quality, queries, secrets
from skyledger.sources.scratch import create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(repartition_if_needed(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(repartition_if_needed(docs), benchmark_df)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces packed into evenly mixed sequences."""
    return queries.build_packed_pieces(repartition_if_needed(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence pieces.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back.
    The stage's intermediate tables are cleaned up once its output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
