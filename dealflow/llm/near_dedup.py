"""Near-duplicate document clustering with locality-sensitive hashing (LSH) on DartMinHash signatures.

Two texts match if the weighted Jaccard similarity of their shingles reaches a threshold. A duplicate class is a
connected component of the match graph. Exact duplicates are collapsed first. Texts with the same band hash share
a bucket, and only those are candidates. Buckets are never capped or expanded into all pairs:

1. Each text is compared with the most central text of each of its buckets. This connects a near-duplicate
   cluster of any size with a few comparisons per text.
2. A bucket that still spans several classes may contain more matches, e.g. when many texts share one passage.
   Its texts go through an exact prefix-filter join that only pairs texts from different classes.

Every match is verified on the full texts. A match is missed only if its texts share no bucket. With the default
options, the false negative rate is 3 in a million at the threshold and lower above it.

Documents have an integer `doc_id` and a `text`. Null, empty and whitespace-only texts form a single class.
Ids may be null or duplicated, and empty input produces an empty result. Other columns are ignored.
"""

from dataclasses import dataclass
from typing import get_args

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.batches import make_scalar_udf
from dealflow.llm.bitmaps import bitmap_filtered_join
from dealflow.llm.columns import pack_row, text_digest, unpack_row
from dealflow.llm.darts import (
    Shingles,
    Weighting,
    band_keys,
    extract_shingles,
    weighted_jaccard,
)
from dealflow.operators.components import connected_components
from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import materialize

# Keeps rounding errors from filtering out a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupOptions:
    """Similarity, LSH and join settings for near-duplicate detection.

    Lookup tables of up to `max_broadcast_rows` documents or buckets are broadcast. Larger ones are folded into a
    bitmap of at most `max_filter_bytes` that filters rows before the shuffle. Neither limit affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: Weighting = "count"
    bands: int = 32
    band_size: int = 5
    max_broadcast_rows: int = 500_000
    max_filter_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes at least 1"
            )
        if self.weighting not in get_args(Weighting):
            raise ValueError(f"the weighting must be one of {get_args(Weighting)}")

    def shingles(self, text: str | None) -> Shingles:
        return extract_shingles(text, self.shingle_words, self.weighting)

    def buckets(self, text: str | None) -> np.ndarray:
        return band_keys(self.shingles(text), self.bands, self.band_size)


def duplicate_classes(
    docs: DataFrame, likeness: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the lowest id in its class) and `class_size` (in rows)."""
    return _assign_duplicate_classes(docs, likeness).select(
        "doc.doc_id", F.col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Keep one unchanged row per class, preferring the lowest id (nulls last), then the lowest text digest."""
    duplicates = _assign_duplicate_classes(docs, likeness).filter(
        F.col("class_size") > 1
    )
    key_counts = duplicates.groupBy(
        "doc", (F.col("doc") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    rows = docs.select(pack_row(), _document_key())
    deduped = _join_lookup(
        rows, duplicate_keys.select("doc"), "doc", "left_anti", likeness
    )
    tied_keys = duplicate_keys.filter("stays").select("doc")
    if not tied_keys.isEmpty():
        deduped = deduped.unionByName(
            _join_lookup(rows, tied_keys, "doc", "left_semi", likeness).dropDuplicates(
                ["doc"]
            )
        )
    return deduped.select(unpack_row(docs.columns))


def _document_key() -> Column:
    """Build the struct key that identifies a document. The preferred document sorts first."""
    doc_id = F.col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        text_digest("text").alias("digest"),
    )
    return F.struct(*fields).alias("doc")


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, likeness: NearDedupOptions
) -> DataFrame:
    if lookup_df.count() <= likeness.max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), key, how)
    return bitmap_filtered_join(df, lookup_df, key, how, likeness.max_filter_bytes)


def _assign_duplicate_classes(docs: DataFrame, likeness: NearDedupOptions) -> DataFrame:
    """Return each row's `doc` key, the canonical document of its class (`keeper`) and the `class_size`."""
    buckets_udf = make_scalar_udf(likeness.buckets, "array<bigint>")
    signatures = materialize(
        docs.select(_document_key(), buckets_udf("text").alias("buckets"))
    )
    distinct_docs = materialize(
        signatures.groupBy("doc.digest").agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    nodes = _build_candidate_nodes(distinct_docs, likeness)
    texts = _join_lookup(
        docs.select(_document_key(), "text"),
        nodes.select("doc", "node"),
        "doc",
        "inner",
        likeness,
    )
    components = _find_components(
        nodes,
        materialize(texts.select("node", "text").dropDuplicates(["node"])),
        likeness,
    )

    labels = components.select("node.digest", F.col("component.digest").alias("label"))
    members = (
        distinct_docs.drop("buckets")
        .join(labels, "digest", "left")
        .filter("label IS NOT NULL OR copies > 1")
    )
    members = materialize(members.withColumn("label", F.coalesce("label", "digest")))
    classes = members.groupBy("label").agg(
        F.min("doc").alias("keeper"), F.sum("copies").alias("class_size")
    )
    by_digest = materialize(
        salted_join(
            members.select("digest", "label"), materialize(classes), "label"
        ).drop("label")
    )
    return salted_join(
        signatures.select("doc", "doc.digest"), by_digest, "digest"
    ).select(
        "doc",
        F.coalesce("keeper", "doc").alias("keeper"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def _build_candidate_nodes(
    distinct_docs: DataFrame, likeness: NearDedupOptions
) -> DataFrame:
    """Return texts with LSH collisions and their shared buckets. `node` sorts by descending total bucket size."""
    members = distinct_docs.select("doc", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = (
        _join_lookup(members, shared_buckets, "bucket", "inner", likeness)
        .groupBy("doc")
        .agg(
            F.collect_list(F.struct("bucket", "size")).alias("buckets"),
            (-F.sum("size")).alias("solitude"),
        )
    )
    return materialize(
        candidates.select(
            "doc", "buckets", F.struct("solitude", "doc.digest").alias("node")
        )
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: NearDedupOptions
) -> DataFrame:
    """Label each node with its connected `component` in the graph of verified matches."""
    members = nodes.select("node", F.inline("buckets"))
    centres = materialize(members.groupBy("bucket").agg(F.min("node").alias("b")))
    centre_pairs = (
        salted_join(members, centres, "bucket", "inner")
        .select(F.col("node").alias("a"), "b")
        .filter("a != b")
    )
    components = connected_components(_verified(centre_pairs, texts, likeness))
    labelled = (
        nodes.drop("doc")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    labelled = materialize(labelled)

    edges = _verified(
        _find_prefix_candidates(
            _find_unresolved_nodes(labelled).join(texts, "node"), likeness
        ),
        texts,
        likeness,
    )
    merged = connected_components(
        edges.select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    )
    joined = salted_join(labelled, merged.toDF("component", "merged"), "component")
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: NearDedupOptions
) -> DataFrame:
    """Return the distinct node pairs (`a`, `b`) whose weighted Jaccard similarity reaches the threshold."""
    text_pairs = pairs = materialize(pairs.distinct())
    for side in "ab":
        text_pairs = salted_join(
            text_pairs, texts.toDF(side, f"{side}_text"), side, "inner", skew_of=pairs
        )
    jaccard_udf = make_scalar_udf(
        lambda pair: weighted_jaccard(*map(likeness.shingles, pair)), "double"
    )
    return text_pairs.filter(
        jaccard_udf(F.array("a_text", "b_text")) >= likeness.threshold
    ).select(*pairs.columns)


def _find_unresolved_nodes(labelled: DataFrame) -> DataFrame:
    """Return nodes in buckets that span several components. Two-node buckets were already compared and are skipped."""
    members = labelled.select("node", "component", F.inline("buckets")).filter(
        F.col("size") > 2
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    unresolved = salted_join(
        members, materialize(buckets.filter("divided")), "bucket", "left_semi"
    )
    return unresolved.select("node", "component").distinct()


def _find_prefix_candidates(texts: DataFrame, likeness: NearDedupOptions) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    With shingles ordered by ascending frequency, the overlap of two texts is bounded by each one's remaining weight
    (`left`) from their first common shingle onward. Boilerplate sorts last, where little weight remains.
    """
    overlap_ratio = likeness.threshold / (1 + likeness.threshold) - _TOLERANCE
    prefixes = _build_prefixes(texts, likeness)
    a_prefixes = prefixes.toDF("shingle", "a", "a_component", "a_total", "a_left")
    b_prefixes = prefixes.filter(F.col("left") >= 2 * overlap_ratio * F.col("total"))
    b_prefixes = b_prefixes.toDF("shingle", "b", "b_component", "b_total", "b_left")

    # Join against per-component aggregates first to avoid generating pairs within a large component.
    min_weights = materialize(
        b_prefixes.groupBy("shingle", "b_component").agg(
            F.min("b_total").alias("lightest")
        )
    )
    candidates = salted_join(a_prefixes, min_weights, "shingle", "inner").filter(
        (F.col("a_component") != F.col("b_component"))
        & (F.col("lightest") <= F.col("a_total"))
        & (F.col("a_left") >= overlap_ratio * (F.col("a_total") + F.col("lightest")))
    )
    pairs = salted_join(
        materialize(candidates),
        b_prefixes,
        ["shingle", "b_component"],
        "inner",
        right_repeats=True,
    )
    is_b_smaller = F.struct("b_total", "b") < F.struct("a_total", "a")
    may_reach_threshold = F.least("a_left", "b_left") >= overlap_ratio * (
        F.col("a_total") + F.col("b_total")
    )
    return pairs.filter(is_b_smaller & may_reach_threshold).select(
        "a", "b", "a_component", "b_component"
    )


def _build_prefixes(texts: DataFrame, likeness: NearDedupOptions) -> DataFrame:
    """Return each text's prefix: the shared shingles rare enough to be its first in common with a matching text."""

    def compute_shingle_weights(text: str | None) -> dict:
        hashes, weights = likeness.shingles(text)
        return {
            "shingle": hashes.view(np.int64),
            "weight": weights,
            "total": weights.sum(),
        }

    bag = make_scalar_udf(
        compute_shingle_weights,
        "struct<shingle: array<bigint>, weight: array<double>, total: double>",
    )("text")
    bags = materialize(
        texts.select("node", "component", bag.alias("bag")).select(
            "node", "component", "bag.*"
        )
    )
    shingles = bags.select(
        "node", "component", "total", F.inline(F.arrays_zip("shingle", "weight"))
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_weights = salted_join(
        shingles, shared_shingles, "shingle", "inner"
    ).withColumn("left", F.sum("weight").over(frequency_window))
    prefixes = suffix_weights.filter(
        F.col("left") >= (likeness.threshold - _TOLERANCE) * F.col("total")
    )
    return materialize(prefixes.select("shingle", "node", "component", "total", "left"))
