"""Shards contain every row exactly once, are sorted by key and are balanced by byte size."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, spark_partition_id

from skyledger.llm import queries
from skyledger.llm.sharding import shard_documents, write_shards
from tests.support import (
    assert_same_rows,
    select_columns,
    get_query_plan,
    read_table,
    collect_rows,
    session_settings,
)


def test_assigns_each_row_a_unique_slot_in_balanced_shards(spark, corpus_dir):
    actual = collect_rows(queries.document_shards(spark, corpus_dir))
    encoded_docs = [
        (row, (row["text"] or "").encode())
        for row in read_table(corpus_dir, "documents")
    ]
    expected = [
        dict(doc_id=row["doc_id"], size=len(text) + 1, text_crc32=zlib.crc32(text))
        for row, text in encoded_docs
    ]
    assert_same_rows(select_columns(actual, "doc_id", "size", "text_crc32"), expected)
    rows_by_shard = defaultdict(list)
    for row in actual:
        rows_by_shard[row["shard"]].append(row)
    assert set(rows_by_shard) <= set(range(8))
    doc_sizes = [row["size"] for row in actual]
    for rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
        assert abs(sum(row["size"] for row in rows) - sum(doc_sizes) / 8) <= max(
            doc_sizes
        )


def test_splits_hot_key_across_shards_but_keeps_small_groups_together(spark):
    text = expr("if(id % 3 = 0, 'the same', concat('text ', id div 4))")
    docs_df = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        sharded_df = shard_documents(docs_df, 8, tolerance=0.002)
        assert get_query_plan(sharded_df).count(") Exchange") == 1
        pdf = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 8
        and (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.004
    )
    assert pdf.task.value_counts(normalize=True).max() < 0.07
    assert pdf.groupby("text").shard.nunique().loc[lambda n: n > 1].index.tolist() == [
        "the same"
    ]
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_written_shards_are_globally_sorted_by_custom_key(spark, tmp_path):
    docs_df = spark.range(-500, 500).selectExpr(
        "id * id * id AS doc_id", "repeat('é', id % 7) AS text"
    )
    write_shards(
        shard_documents(docs_df, 3, key=-col("doc_id")), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [i**3 for i in range(499, -501, -1)]
    assert len({file.parent for file in files}) == 3
