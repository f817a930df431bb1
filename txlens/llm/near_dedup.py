"""Near-duplicate clustering with DartMinHash signatures and LSH banding.

Two texts match if the weighted Jaccard similarity of their shingles is at least the threshold.
Clusters are the connected components of the match graph. Every match is verified against the texts.
Buckets are never expanded into all pairs, and never truncated:

1. Deduplicate identical texts, then bucket the remaining texts by band hash.
2. Compare each member with its bucket's pivot. If all members match it, the bucket is resolved.
3. Re-bucket the members of unresolved buckets by their rarest shingles and compare with a pivot
   again. Matching texts always share one of these shingles (prefix filtering; Xiao et al.,
   WWW 2008), while boilerplate common to many texts is too frequent to be in the prefix.
4. Compare members outside each such bucket's largest cluster with the members of other clusters.

Steps 2 to 4 are exact, so a match is missed only if its texts share no band. With the default
bands, the false negative rate is 3 per million pairs at the threshold and far lower above it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from txlens.graph.components import connected_components
from txlens.llm import darts
from txlens.llm.arrays import list_offsets, combine_hashes
from txlens.llm.documents import (
    DOCUMENT_KEY,
    select_canonical_documents,
    keep_distinct_documents,
    text_key,
    sanitized_text,
)
from txlens.llm.workers import sliced_udf
from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key
from txlens.sources.scratch import ScratchTables

# Loosens the pruning bounds so that rounding error never drops a pair exactly at the threshold.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_coordinates: int = 5

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's `size` in shingles and its `buckets`, one hash per band."""
        shingle_sets = darts.build_shingle_sets(texts.to_pylist(), self.shingle_words)
        signatures = darts.compute_signatures(
            shingle_sets, self.bands * self.band_coordinates
        )
        buckets = combine_hashes(
            list(signatures.reshape(-1, self.band_coordinates).T)
        ).view(np.int64)
        buckets_by_text = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, buckets
        )
        sizes = shingle_sets.totals().astype(np.int32)
        return pa.StructArray.from_arrays([sizes, buckets_by_text], ["size", "buckets"])

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles with their weights."""
        shingle_sets = darts.build_shingle_sets(texts.to_pylist(), self.shingle_words)
        fields = [
            shingle_sets.elements.view(np.int64),
            shingle_sets.weights.astype(np.int32),
        ]
        entries = pa.StructArray.from_arrays(fields, ["bucket", "weight"])
        return pa.ListArray.from_arrays(list_offsets(shingle_sets.counts), entries)

    def linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair meets the threshold. Each distinct text is shingled once."""
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        shingle_sets = darts.build_shingle_sets(
            encoded.dictionary.to_pylist(), self.shingle_words
        )
        similarity = darts.weighted_jaccard(
            shingle_sets, *encoded.indices.to_numpy().reshape(2, -1)
        )
        return pa.array(similarity >= self.threshold)


def _as_partner(members: DataFrame) -> DataFrame:
    renames = {name: f"partner_{name}" for name in members.columns if name != "bucket"}
    return members.withColumnsRenamed(renames)


def _sizes_compatible() -> Column:
    return (col("size") <= col("partner_reach")) & (col("partner_size") <= col("reach"))


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    endpoints = least("id", "partner_id").alias("src"), greatest(
        "id", "partner_id"
    ).alias("dst")
    return (
        candidates.filter(col("id") != col("partner_id")).select(*endpoints).distinct()
    )


def _replace_ids_with_labels(
    df: DataFrame, labels: DataFrame, column: str
) -> DataFrame:
    """Replace the ids in `column` with their labels, leaving unlabeled ids unchanged."""
    joined = join_on(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


class _SimilarPairSearch:
    """Runs steps 2 to 4 over distinct texts that have an `id`, a `size` and `buckets`."""

    def __init__(
        self, spark: SparkSession, likeness: SimilarityConfig, scratch: ScratchTables
    ):
        self._threshold = likeness.threshold - _EPSILON
        self._scratch = scratch
        self._linked = sliced_udf(spark, likeness.linked, "boolean")
        shingles_schema = "array<struct<bucket: bigint, weight: int>>"
        self._shingles = sliced_udf(spark, likeness.shingles, shingles_schema)

    def classes(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the cluster `label` of each `id` that shares a bucket with another."""
        save = self._scratch.save
        pivot_pairs = save(self._band_spokes(sketches))
        candidates = sketches.join(
            pivot_pairs.select("id").distinct(), "id", "semi"
        ).drop("buckets")
        distinct_texts = first_per_key(
            docs.select(text_key(), sanitized_text()), ["text_key"], [lit(0)]
        )
        texts = save(distinct_texts.join(candidates, "text_key").drop("text_key"))

        size_columns = "size", "partner_size"
        size_filter = least(*size_columns) >= self._threshold * greatest(*size_columns)
        comparisons = self._verified(
            _distinct_pairs(pivot_pairs.filter(size_filter)), texts
        )
        unresolved = texts.join(
            self._unsettled(pivot_pairs, comparisons.filter("linked")), "id", "semi"
        )
        members = self._rare_shingle_spokes(unresolved)
        comparisons = self._verified(
            _distinct_pairs(members.filter(_sizes_compatible())), texts, comparisons
        )
        labels = self._joined(
            save(texts.select("id", col("id").alias("label"))), comparisons
        )

        members = join_on(
            members.select("bucket", "id", "size", "reach"), labels, ["id"]
        )
        new_pairs = _distinct_pairs(self._across_classes(save(members))).join(
            comparisons, ["src", "dst"], "anti"
        )
        labels = self._joined(labels, self._verified(new_pairs, texts))
        self._scratch.release(pivot_pairs, texts)
        return labels

    @staticmethod
    def _band_spokes(sketches: DataFrame) -> DataFrame:
        """Pair each member of a shared LSH bucket with that bucket's pivot."""
        members = sketches.select("id", explode("buckets").alias("bucket"))
        pivots = members.groupBy("bucket").agg(
            F.min("id").alias("partner_id"), count("*").alias("members")
        )
        pivot_pairs = join_on(members, pivots.filter(col("members") > 1), ["bucket"])
        sizes = sketches.select("id", "size")
        return join_on(
            join_on(pivot_pairs, sizes, ["id"]), _as_partner(sizes), ["partner_id"]
        )

    @staticmethod
    def _unsettled(pivot_pairs: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the ids in buckets of three or more where some member does not match the pivot."""
        candidates = pivot_pairs.filter(
            (col("members") > 2) & (col("id") != col("partner_id"))
        )
        matched_pairs = matches.select(
            col("src").alias("partner_id"), col("dst").alias("id")
        )
        buckets = (
            candidates.join(matched_pairs, matched_pairs.columns, "anti")
            .select("bucket")
            .distinct()
        )
        return join_on(pivot_pairs, buckets, ["bucket"], "semi").select("id").distinct()

    def _rare_shingle_spokes(self, texts: DataFrame) -> DataFrame:
        """Step 3: bucket texts by their rarest shared shingles and pair them with each pivot.

        The overlap of two texts is at most either one's remaining weight (`rest`) from their
        rarest shared shingle onward. This gives an upper bound (`reach`) on a partner's size.
        """
        shingle_sets = self._scratch.save(
            texts.select("id", "size", self._shingles("text").alias("bag"))
        )
        shingles = shingle_sets.select("id", "size", inline("bag"))
        shared_shingles = shingles.groupBy("bucket").count().filter(col("count") > 1)
        frequency_window = Window.partitionBy("id").orderBy(desc("count"), "bucket")
        suffix_weight = F.sum("weight").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        max_partner_size = floor(col("rest") * (1 + 1 / self._threshold)) - col("size")
        ranked = join_on(shingles, shared_shingles, ["bucket"]).withColumn(
            "rest", suffix_weight
        )
        prefix_shingles = ranked.filter(col("rest") >= self._threshold * col("size"))
        members = prefix_shingles.select(
            "bucket", "id", "size", max_partner_size.alias("reach")
        )
        members = self._scratch.replace(shingle_sets, members)

        # Use the member with the least unique content as the pivot, as it is most likely to match.
        pivot_key = struct(col("reach") / col("size"), "id", "size", "reach")
        bucket_stats = members.groupBy("bucket").agg(
            F.max(pivot_key).alias("pivot"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            count("*").alias("members"),
        )
        pivot_pairs = join_on(
            members, bucket_stats.filter(col("members") > 1), ["bucket"]
        )
        size_filter = (col("reach") >= col("least_size")) & (
            col("size") <= col("most_reach")
        )
        partner_columns = [
            col(f"pivot.{n}").alias(f"partner_{n}") for n in ("id", "size", "reach")
        ]
        pivot_pairs = pivot_pairs.filter(size_filter).select(
            *members.columns, *partner_columns
        )
        return self._scratch.replace(members, pivot_pairs)

    @staticmethod
    def _across_classes(members: DataFrame) -> DataFrame:
        """Step 4: pair members outside a bucket's largest cluster with those of other clusters."""
        cluster_sizes = members.groupBy("bucket", "label").count()
        largest = cluster_sizes.groupBy("bucket").agg(
            max_by("label", struct("count", "label"))
        )
        outside_largest = join_on(
            members, largest.toDF("bucket", "label"), ["bucket", "label"], "anti"
        )
        is_candidate = (col("label") != col("partner_label")) & _sizes_compatible()
        return join_on(
            _as_partner(members), outside_largest, ["bucket"], where=is_candidate
        )

    def _verified(
        self, pairs: DataFrame, texts: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        """Compute `linked` for pairs not already in `previous`, and union the results with it."""
        if previous is not None:
            pairs = pairs.join(previous, ["src", "dst"], "anti")
        for side in ("src", "dst"):
            pairs = join_on(
                pairs, texts.select("id", "text").toDF(side, f"{side}_text"), [side]
            )
        is_match = self._linked("src_text", "dst_text").alias("linked")
        comparisons = self._scratch.save(pairs.select("src", "dst", is_match))
        return comparisons if previous is None else previous.union(comparisons)

    def _joined(self, labels: DataFrame, comparisons: DataFrame) -> DataFrame:
        """Merge the clusters connected by matching pairs and return the updated labels."""
        matches = comparisons.filter("linked").select("src", "dst")
        if matches.isEmpty():
            return labels
        edges = _replace_ids_with_labels(
            _replace_ids_with_labels(matches, labels, "src"), labels, "dst"
        )
        components = connected_components(
            self._scratch.save(edges.distinct()), self._scratch
        )
        return self._scratch.save(_replace_ids_with_labels(labels, components, "label"))


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row with its cluster's `keep_id` and row count (`group_size`), and a `kept` flag.

    Each cluster keeps the row with the largest `doc_id`. Null ids rank last, and only one of any
    duplicate rows is kept. Texts shorter than a shingle match only if all their words are equal,
    so null, empty and blank texts form one cluster. The threshold is inclusive. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "near-copies")
    sketch_udf = sliced_udf(spark, likeness.sketch, "size int, buckets array<bigint>")
    sketched = docs.select(
        "doc_id", text_key(), sketch_udf(sanitized_text()).alias("sketch")
    )
    row_id = monotonically_increasing_id().alias("id")
    rows = scratch.save(sketched.select(*DOCUMENT_KEY, "sketch.*", row_id))
    sketches = scratch.save(
        first_per_key(rows.drop("doc_id"), ["text_key"], [col("id")])
    )

    labels = _SimilarPairSearch(spark, likeness, scratch).classes(docs, sketches)
    clusters = _replace_ids_with_labels(sketches.select("text_key", "id"), labels, "id")
    doc_counts = rows.groupBy(DOCUMENT_KEY).agg(count("*").alias("copies"))
    clustered_docs = scratch.save(join_on(doc_counts, clusters, ["text_key"]))
    scratch.release(rows, sketches)
    return select_canonical_documents(clustered_docs, "id")


def drop_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    return keep_distinct_documents(
        docs, find_near_duplicates(docs, likeness).filter("kept")
    )
