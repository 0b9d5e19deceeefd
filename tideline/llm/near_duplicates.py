"""Cluster near-duplicate documents by the similarity of their bags of word shingles.

1. Exact duplicates are collapsed into one *node*, so they cost no more than a single text.
2. BagMinHash signatures are split into LSH bands, and nodes with a matching band share a *bucket*.
3. Each bucket member is compared with the bucket's most representative member, its *hub*. This
   resolves nearly all clusters with one comparison per member.
4. In buckets that still span several clusters, members of different clusters are compared. Large
   buckets are first split by prefix filtering on the rarest shingles, which loses no similar pair.

Every edge is verified on the full bags. Each connected component is a cluster, called a *class* in
the output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from tideline.functions.columns import column
from tideline.llm import arrays
from tideline.llm.bag_minhash import ShingleBags, compute_signatures
from tideline.llm.components import connected_components
from tideline.llm.frames import Batches, Workspace, salted_join, store, apply_text_udf
from tideline.llm.texts import TextBatch, iter_text_chunks

# Prevents floating-point rounding from dropping pairs exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Find near-duplicate clusters among documents with ``doc_id`` and ``text`` columns.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    With the default bands, the false negative rate is 1 in 1.6 million at similarity 0.8, and lower
    above it. A text shorter than one shingle only matches texts with the same words, so null, empty
    and blank texts form one cluster. Buckets with more than ``crowded`` members are split, which
    affects performance but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_size: int = 5
    crowded: int = 32

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id, class_size)`` for every row, including duplicates.

        ``class_id`` is the smallest id in the cluster, and is null only if all its ids are null.
        """
        with Workspace(docs.sparkSession) as workspace:
            rows, nodes = self._label(docs, workspace)
            agg_exprs = F.min("doc_id").alias("class_id"), F.sum("copies").alias(
                "class_size"
            )
            clusters = salted_join(
                nodes, nodes.groupBy("label").agg(*agg_exprs), "label"
            )
            joined = salted_join(rows, clusters.drop("doc_id"), "digest")
            return store(joined.select("doc_id", "class_id", "class_size"))

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per cluster, by smallest id (nulls last), then content."""
        with Workspace(docs.sparkSession) as workspace:
            first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
                "first"
            )
            first_per_cluster = (
                self._label(docs, workspace)[1].groupBy("label").agg(first_doc)
            )
            doc_key = struct("first.doc_id", "first.digest").alias("identity")
            canonical_keys = store(first_per_cluster.select(doc_key))
        rows = docs.select(
            _document_key(), struct(*map(column, docs.columns)).alias("doc")
        )
        tie_breaker = to_json(col("doc").dropFields("text"))
        dedup_window = Window.partitionBy("identity").orderBy(tie_breaker)
        canonical_rows = rows.join(canonical_keys, "identity", "left_semi")
        return (
            canonical_rows.withColumn("n", row_number().over(dedup_window))
            .where("n = 1")
            .select("doc.*")
        )

    def _label(
        self, docs: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``(doc_id, digest)`` per row and ``(digest, doc_id, copies, label)`` per node."""
        lsh_params = {"bands": self.bands, "band_size": self.band_size}
        compute_bands = partial(
            _compute_lsh_bands, shingle_words=self.shingle_words, **lsh_params
        )
        sketch = apply_text_udf(
            docs.sparkSession, compute_bands, "total long, bands array<long>", "text"
        )
        rows = workspace.store(
            docs.select(_document_key(), sketch.alias("s")).select("identity.*", "s.*")
        )
        nodes = rows.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("total").alias("total"),
            first("bands").alias("bands"),
        )
        nodes = workspace.store(nodes.withColumn("node", monotonically_increasing_id()))

        postings = nodes.select("node", "total", explode("bands").alias("bucket"))
        shared_buckets = (
            postings.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
        )
        members = workspace.store(salted_join(postings, shared_buckets, "bucket"))
        texts = workspace.store(
            _join_node_texts(
                nodes.join(members.select("node").distinct(), "node"), docs
            )
        )

        members_with_hubs = workspace.store(_with_hubs(members))
        hub_pairs = members_with_hubs.where(
            self._may_match("total", "other_total")
        ).select("node", "other")
        labels = connected_components(
            self._verified(hub_pairs, texts, workspace), workspace
        )
        non_hub_members = members_with_hubs.select("bucket", "node", "total")
        remaining_pairs = self._unsettled_pairs(
            non_hub_members, labels, texts, workspace
        )
        labels = connected_components(
            self._verified(remaining_pairs, texts, workspace).union(labels), workspace
        )
        labelled = _with_labels(nodes, labels).select(
            "digest", "doc_id", "copies", "label"
        )
        return rows.select("doc_id", "digest"), workspace.store(labelled)

    def _may_match(self, max_overlap_col: str, other_max_overlap_col: str) -> Column:
        """Check whether two bags can meet the threshold, given upper bounds on their overlap."""
        required_overlap = (
            self.threshold / (1 + self.threshold) * (col("total") + col("other_total"))
        )
        return (
            least(max_overlap_col, other_max_overlap_col) + _TOLERANCE
            >= required_overlap
        )

    def _unsettled_pairs(
        self,
        members: DataFrame,
        labels: DataFrame,
        texts: DataFrame,
        workspace: Workspace,
    ) -> DataFrame:
        mixed_buckets = _find_mixed_buckets(
            members.withColumn("reach", col("total")), labels, workspace
        )
        pairs = self._pairs_across_classes(
            mixed_buckets.where(col("size") <= self.crowded)
        )
        large_bucket_nodes = mixed_buckets.where(col("size") > self.crowded).select(
            "node"
        )
        if large_bucket_nodes.isEmpty():
            return pairs
        prefixes = self._rarest_shingles(
            texts.join(large_bucket_nodes.distinct(), "node"), workspace
        )
        return pairs.union(
            self._pairs_across_classes(_find_mixed_buckets(prefixes, labels, workspace))
        )

    def _pairs_across_classes(self, mixed_buckets: DataFrame) -> DataFrame:
        """Return cross-cluster candidate pairs without self-joining a bucket's largest cluster."""
        member_cols = ("node", "total", "reach", "label")
        minority_members = mixed_buckets.where("label != main_label")
        minority_members = minority_members.select(
            "bucket", *(col(c).alias(f"other_{c}") for c in member_cols)
        )
        pairs = salted_join(mixed_buckets, minority_members, "bucket")
        pairs = pairs.where("label = main_label OR label < other_label")
        pairs = pairs.where(self._may_match("reach", "other_reach"))
        return pairs.select("node", col("other_node").alias("other"))

    def _rarest_shingles(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Index each text by every shingle that could be the rarest it shares with a similar text.

        This is prefix filtering. ``reach`` is the cumulative weight of a shingle and all more
        frequent ones in the text, which bounds the overlap when it is the rarest shared shingle.
        """
        schema = "node long, total long, bucket long, weight long"
        extract_shingles = partial(_extract_shingles, shingle_words=self.shingle_words)
        shingles = workspace.store(texts.mapInArrow(extract_shingles, schema))
        shared_shingles = (
            shingles.groupBy("bucket").agg(count("*").alias("texts")).where("texts > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("texts"), "bucket")
        max_overlap = F.sum("weight").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        ranked = salted_join(shingles, shared_shingles, "bucket").withColumn(
            "reach", max_overlap
        )
        ranked = ranked.where(
            col("reach") + _TOLERANCE >= self.threshold * col("total")
        )
        return ranked.select("bucket", "node", "total", "reach")

    def _verified(
        self, pairs: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        pairs = workspace.store(pairs.distinct())
        with_left_text = salted_join(pairs, texts, "node")
        text_pairs = salted_join(
            with_left_text, texts.toDF("other", "other_text"), "other", keys_from=pairs
        )
        filter_similar = partial(
            _filter_similar_pairs,
            shingle_words=self.shingle_words,
            threshold=self.threshold,
        )
        return text_pairs.mapInArrow(filter_similar, "node long, other long")


def _compute_lsh_bands(
    texts: TextBatch, shingle_words: int, bands: int, band_size: int
) -> dict:
    bags = ShingleBags(texts, shingle_words)
    # Cast to float32 to mask last-bit differences in logarithms across machines.
    signatures = (
        compute_signatures(bags, bands * band_size).astype(np.float32).view(np.uint32)
    )
    keys = np.tile(arrays.mix64(np.arange(bands, dtype=np.uint64)), len(texts))
    for band_row in signatures.reshape(-1, band_size).T:
        keys = arrays.mix64(keys + band_row)
    bounds = bands * np.arange(len(texts) + 1)
    return {"total": bags.totals, "bands": arrays.to_lists(keys.view(np.int64), bounds)}


def _document_key() -> Column:
    digest = unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))
    return struct(col("doc_id").alias("doc_id"), digest.alias("digest")).alias(
        "identity"
    )


def _join_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(node, text)``. The join key includes the id to avoid skew from duplicate texts."""
    node_keys = nodes.select("node", struct("doc_id", "digest").alias("identity"))
    matched = docs.select(_document_key(), "text").join(node_keys, "identity")
    return matched.dropDuplicates(["identity"]).select("node", "text")


def _with_hubs(members: DataFrame) -> DataFrame:
    """Pair non-hub members with their bucket's hub, the member whose bucket sizes sum highest."""
    scored = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    hubs = scored.groupBy("bucket").agg(
        F.max(struct("company", "node", "total")).alias("hub")
    )
    hubs = hubs.select("bucket", "hub.node", "hub.total").toDF(
        "bucket", "other", "other_total"
    )
    return salted_join(members.drop("size"), hubs, "bucket").where("node != other")


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _find_mixed_buckets(
    members: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of multi-cluster buckets, with each bucket's size and largest cluster."""
    members = workspace.store(_with_labels(members, labels))
    buckets = members.groupBy("bucket", "label").count().groupBy("bucket")
    buckets = buckets.agg(
        F.sum("count").alias("size"),
        F.max("count").alias("main_size"),
        F.max(struct("count", "label"))["label"].alias("main_label"),
    )
    mixed_buckets = buckets.where("main_size < size").drop("main_size")
    return workspace.store(salted_join(members, mixed_buckets, "bucket"))


def _extract_shingles(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        for offset, texts in iter_text_chunks(batch["text"]):
            bags = ShingleBags(texts, shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"].take(offset + bags.owner),
                    "total": bags.totals[bags.owner],
                    "bucket": bags.elements.view(np.int64),
                    "weight": bags.weights,
                }
            )


def _filter_similar_pairs(
    batches: Batches, shingle_words: int, threshold: float
) -> Batches:
    for batch in batches:
        left, right = (
            chain.from_iterable(
                ShingleBags(chunk, shingle_words)
                for _, chunk in iter_text_chunks(texts)
            )
            for texts in (batch["text"], batch["other_text"])
        )
        is_similar = [
            _weighted_jaccard(*a, *b) >= threshold for a, b in zip(left, right)
        ]
        yield batch.select(["node", "other"]).filter(is_similar)


def _weighted_jaccard(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    indices = np.minimum(
        np.searchsorted(other_elements, elements), len(other_elements) - 1
    )
    intersection = np.minimum(weights, other_weights[indices])[
        other_elements[indices] == elements
    ].sum()
    return intersection / (weights.sum() + other_weights.sum() - intersection)
