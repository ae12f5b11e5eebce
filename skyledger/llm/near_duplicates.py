"""Cluster near-duplicate documents using Order MinHash LSH and banded alignment.

1. Deduplicate identical texts into one node each, and hash every node into its LSH buckets.
2. Align each bucket member with the bucket leader only. The leader is the member whose buckets are
   largest, which puts it near its cluster's centre. Clusters are the connected components of the
   verified pairs.
3. A bucket that still spans several clusters may contain a missed pair. Apply an exact prefix
   filter to its members' rarest shingles, and align the resulting candidates too.

Every similar pair that shares a bucket therefore ends up in the same cluster, without capping a
bucket, collecting it into a single task or generating all of its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from skyledger.llm import frames
from skyledger.llm.batches import map_batches
from skyledger.llm.classes import find_connected_components, with_component_root
from skyledger.llm.order_minhash import OrderMinHash, labelled
from skyledger.operators.skew import prefilter_by_numeric_keys, salted_join
from skyledger.sources.scratch import materialize, materialize_result


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` (cluster row count) for each input row.

    A cluster contains texts that are identical or connected by a chain of similar pairs. Its
    ``class_id`` is its minimum ``doc_id``, which is null only if all its ids are null. Full texts
    are compared, ignoring ASCII case and punctuation. Texts without words match only if identical,
    and null is treated as empty. Repeated rows count as duplicates. Clustering uses text only, so
    rows with the same id may be in different clusters. Empty input returns no rows; other columns
    are ignored.
    """
    clusters = materialize(
        _build_clusters(docs, method).select("key", "class_id", "class_size")
    )
    doc_keys = materialize(
        docs.select(frames.doc_id(), frames.text_hash().alias("key"))
    )
    return salted_join(doc_keys, clusters, ["key"], ["doc_id"]).drop("key")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the lowest-id row of each ``cluster_near_duplicates`` cluster, with all its columns."""

    def get_representative_keys() -> DataFrame:
        representatives = _build_clusters(docs, method).filter("key = class_key")
        return representatives.select(
            frames.row_key(col("class_id"), col("key")).alias("row")
        )

    keys_to_keep = materialize_result(docs.sparkSession, get_representative_keys)
    row_key = frames.row_key(frames.doc_id(), frames.text_hash()).alias("row")
    is_first_copy = F.row_number().over(Window.partitionBy("row").orderBy("row")) == 1
    rows = docs.select(frames.pack_row(), row_key).withColumn("stays", is_first_copy)
    return frames.unpack_row(
        rows.filter("stays").join(keys_to_keep, "row", "left_semi")
    )


def _build_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Map each distinct text ``key`` to its cluster's size and representative id and key."""
    nodes = materialize(_compute_sketches(docs, method))
    members = _find_shared_buckets(nodes)
    texts = materialize(_get_node_texts(docs, nodes.join(members, "node", "left_semi")))
    roots = find_connected_components(
        _verified(_build_leader_pairs(members, method), texts, method)
    )
    unresolved_members = _filter_multi_cluster_buckets(members, roots)
    unresolved_texts = with_component_root(texts, roots).join(
        unresolved_members, "node", "left_semi"
    )
    missed_pairs = _verified(
        _find_cross_cluster_candidates(unresolved_texts, method), texts, method
    )
    if missed_pairs.count():
        roots = find_connected_components(
            roots.toDF("a", "b").unionByName(missed_pairs)
        )

    clustered = materialize(with_component_root(nodes.drop("buckets"), roots))
    representative = F.min(struct(isnull("doc_id"), "doc_id", "key"))
    clusters = clustered.groupBy("root").agg(
        representative["doc_id"].alias("class_id"),
        representative["key"].alias("class_key"),
        F.sum("copies").alias("class_size"),
    )
    return salted_join(
        clustered.select("key", "root"), materialize(clusters), ["root"], ["key"]
    )


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``size`` in shingles and LSH ``buckets``."""

    def sketch_batch(batch: pa.RecordBatch):
        shingles = list(method.shingles(batch["text"]))
        sketches = {
            "size": list(map(len, shingles)),
            "buckets": list(map(method.buckets, shingles)),
        }
        return {"doc_id": batch["doc_id"], "key": batch["key"], **sketches}

    rows = docs.select(
        frames.doc_id(), frames.text_hash().alias("key"), frames.text_or_empty()
    )
    sketched = map_batches(
        rows, sketch_batch, "doc_id long, key binary, size long, buckets array<long>"
    )
    deduplicated = sketched.groupBy("key", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain at least two nodes.

    ``crowd`` is the bucket size, and ``centrality`` is the total size of a node's shared buckets.
    """
    exploded = nodes.select("node", "size", explode("buckets").alias("bucket"))
    bucket_sizes = (
        exploded.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    bucket_sizes = materialize(bucket_sizes)
    members = prefilter_by_numeric_keys(exploded, bucket_sizes.select("bucket")).join(
        bucket_sizes, "bucket"
    )
    centrality = F.sum("crowd").over(Window.partitionBy("node"))
    return materialize(members.withColumn("centrality", centrality))


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the ``text`` of the given nodes, returning one row per node."""
    node_keys = materialize(nodes.select("node", "key"))
    rows = docs.select(frames.text_hash().alias("key"), frames.text_or_empty())
    key_hash = xxhash64("key").alias("hashed")
    prefiltered = prefilter_by_numeric_keys(
        rows.select("*", key_hash), node_keys.select(key_hash)
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("hashed"))
    deduplicated = prefiltered.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(node_keys, "key").select("node", "text")


def _build_leader_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    leader = F.max(struct("centrality", "node", "size")).alias("leader")
    with_leader = members.join(
        materialize(members.groupBy("bucket").agg(leader)), "bucket"
    )
    sizes = col("size"), col("leader.size")
    candidates = with_leader.filter("node != leader.node").filter(
        _meets_similarity_threshold(least(*sizes), *sizes, method)
    )
    return candidates.selectExpr("leader.node AS a", "node AS b")


def _meets_similarity_threshold(
    matches: Column, size_a: Column, size_b: Column, method: OrderMinHash
) -> Column:
    """Check whether ``matches`` aligned shingles meet the threshold for texts of these sizes."""
    alignment_length = size_a + size_b - matches
    return (
        matches * method.ratio.denominator >= alignment_length * method.ratio.numerator
    )


def _verified(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the distinct pairs (``a``, ``b``) whose texts pass the alignment check.

    The join on ``a`` is salted because a single value may appear in most pairs.
    """

    def verify_batch(batch: pa.RecordBatch):
        shingles = method.shingles(batch["text_a"]), method.shingles(batch["text_b"])
        similar_pairs = batch.filter(list(map(method.similar, *shingles)))
        return {"a": similar_pairs["a"], "b": similar_pairs["b"]}

    pairs = materialize(pairs.distinct())
    with_text_b = pairs.join(texts.toDF("b", "text_b"), "b")
    text_pairs = salted_join(
        with_text_b, texts.toDF("a", "text_a"), ["a"], ["b"], census=pairs
    )
    return materialize(map_batches(text_pairs, verify_batch, "a long, b long"))


def _filter_multi_cluster_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Buckets of size two are skipped because their only pair has already been checked.
    """
    candidates = members.filter("crowd > 2").select("bucket", "node")
    bucket_flags = (
        with_component_root(candidates, roots)
        .groupBy("bucket")
        .agg(_spans_multiple_clusters().alias("divided"))
    )
    return candidates.join(
        materialize(bucket_flags.filter("divided")), "bucket", "left_semi"
    )


def _spans_multiple_clusters() -> Column:
    return F.min("root") != F.max("root")


def _find_cross_cluster_candidates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Find cross-cluster candidate pairs by prefix filtering, with no false negatives.

    Each text's shingles are ranked by descending document frequency. The overlap of two texts is
    bounded by the rank of their rarest shared shingle, so a similar pair must share a shingle with
    a high enough rank in both. Common passages have low ranks and are filtered out. The largest
    cluster for each shingle is never joined with itself.
    """
    shingles = materialize(_explode_shingles(texts, method))
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("size").alias("shortest"),
        _spans_multiple_clusters().alias("divided"),
    )
    shared_shingles = shingles.join(
        materialize(shingle_stats.filter("holders > 1")), "shingle"
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    best_case_size = greatest("shortest", "rank")
    rare_shingles = materialize(
        shared_shingles.withColumn("rank", rank.cast("long"))
        .filter(
            col("divided")
            & _meets_similarity_threshold(
                col("rank"), col("size"), best_case_size, method
            )
        )
        .select("shingle", "node", "root", "size", "rank")
    )
    cluster_counts = rare_shingles.groupBy("shingle", "root").count()
    largest_clusters = cluster_counts.groupBy("shingle").agg(
        max_by("root", "count").alias("root")
    )
    minority_rows = rare_shingles.join(
        materialize(largest_clusters), ["shingle", "root"], "left_anti"
    )
    pairs = rare_shingles.join(
        minority_rows.select("shingle", struct("*").alias("other")), "shingle"
    )
    max_matches = least("rank", "other.rank")
    is_candidate = _meets_similarity_threshold(
        max_matches, col("size"), col("other.size"), method
    )
    candidates = pairs.filter("root != other.root").filter(is_candidate)
    return candidates.selectExpr("other.node AS a", "node AS b")


def _explode_shingles(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def explode_batch(batch: pa.RecordBatch):
        labels = list(map(labelled, method.shingles(batch["text"])))
        sizes = list(map(len, labels))
        id_columns = {
            name: np.repeat(batch[name].to_numpy(), sizes) for name in ("node", "root")
        }
        shingles = np.concatenate(labels).view(np.int64)
        return {**id_columns, "size": np.repeat(sizes, sizes), "shingle": shingles}

    return map_batches(
        texts, explode_batch, "node long, root long, size long, shingle long"
    )
