"""Near-duplicate clustering with weighted MinHash and locality-sensitive hashing (LSH).

1. Remove exact duplicates and convert the remaining texts to TF-IDF vectors of word shingles.
2. Prune texts whose shared weight fraction is below the threshold, as they cannot match. Compute LSH bands for the
   rest.
3. Pick a representative text (``hub``) for each LSH bucket. Buckets with the same hub form a candidate group, so every
   candidate pair falls within a group.
4. Split each group into tiles of bounded size, replicate the hub to every tile, and verify the candidates in each tile
   by exact similarity.
5. If a multi-tile group is still disconnected, compare the texts outside its largest cluster against every tile.

Candidate pairs are never materialized or capped, and each one is either verified or already connected. Only step 5 is
superlinear, in the number of texts that share bands with a very large group but do not link to it in their own tile.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.llm.arrays import combine_hashes, pack_arrays
from callyield.llm.components import connected_components
from callyield.llm.corpus import (
    skew_safe_join,
    index_array,
    materialize,
    select_texts,
    unique_column_name,
    to_valid_text,
)
from callyield.llm.shingle_weights import VECTOR_SCHEMA, TfIdfSettings, map_vectors
from callyield.llm.weighted_minhash import Sampler, find_spanning_edges
from callyield.operators.ranking import first_per_group

BANDED_SCHEMA = f"{VECTOR_SCHEMA}, bands binary, buckets array<long>"
TILE_TEXTS = 1024
TILE_SHINGLES = 1 << 20
HASH_FILTER_MASK = (1 << 22) - 1
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LSHSettings:
    """Similarity threshold and LSH layout: ``bands`` bands of ``rows`` MinHash samples each.

    With the defaults, the false negative rate for a pair at the threshold is 1 in 14,000.
    """

    threshold: float = 0.8
    bands: int = 24
    rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.bands, self.rows) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and bands and rows positive"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    banding: LSHSettings = LSHSettings(),
    weighting: TfIdfSettings = TfIdfSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in the cluster) and ``class_size`` for each document.

    Documents are linked if their texts are equal or their weighted Jaccard similarity is at least the threshold. Each
    connected component is a cluster. Case and punctuation are ignored. Null and empty texts are equal, and a text with
    no words matches only its exact duplicates. Duplicate rows and rows with null ids are preserved, and a cluster with
    only null ids has a null id. Other columns are ignored, and empty input returns an empty result.
    """
    members, roots = _members_and_roots(docs, banding, weighting)
    aggregations = F.min("first_id").alias("class_id"), F.sum("copies").alias(
        "class_size"
    )
    clusters = materialize(roots.groupBy("root").agg(*aggregations))
    text_clusters = materialize(
        skew_safe_join(roots, clusters, "root", "text_key").select(
            "text_key", "class_id", "class_size"
        )
    )
    return skew_safe_join(members, text_clusters, "text_key", "doc_id").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    banding: LSHSettings = LSHSettings(),
    weighting: TfIdfSettings = TfIdfSettings(),
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, choosing the lowest ``doc_id`` (nulls last)."""
    _, roots = _members_and_roots(docs, banding, weighting)
    key_col = unique_column_name(docs, "text_key")
    rank_col = unique_column_name(docs, "place")
    canonical_keys = first_per_group(
        roots, ["root"], [F.asc_nulls_last("first_id"), "text_key"]
    ).select("text_key")
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.asc_nulls_last("doc_id"))
    )
    deduped = (
        docs.withColumn(key_col, F.xxhash64(to_valid_text()))
        .withColumn(rank_col, row_number)
        .where(F.col(rank_col) == 1)
    )
    return (
        deduped.drop(rank_col)
        .join(
            canonical_keys.toDF(rank_col),
            F.col(key_col) == F.col(rank_col),
            "left_semi",
        )
        .drop(key_col)
    )


def _members_and_roots(
    docs: DataFrame, banding: LSHSettings, weighting: TfIdfSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-text and text-to-cluster mappings.

    The first has each document's ``text_key``. The second has each distinct text's ``first_id``, ``copies`` and
    cluster ``root``.
    """
    keyed = select_texts(docs).withColumn("text_key", F.xxhash64("text"))
    members = materialize(
        keyed.select("doc_id", "text_key", F.octet_length("text").alias("bytes"))
    )
    aggregations = (
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    texts = materialize(members.groupBy("text_key").agg(*aggregations))
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()

    threshold = banding.threshold - ROUNDING_TOLERANCE
    distinct_texts = _deduplicate_texts(keyed, texts)
    add_bands = partial(_with_bands, banding=banding)
    vectors = map_vectors(
        distinct_texts,
        (n_texts, n_bytes or 0),
        weighting,
        threshold,
        add_bands,
        BANDED_SCHEMA,
    )
    components = _verified_components(materialize(vectors), threshold)
    roots = texts.join(
        components.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    return members, materialize(
        roots.withColumn("root", F.coalesce("root", "text_key"))
    )


def _deduplicate_texts(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct text, shuffling only possible duplicates.

    These are the texts whose key matches a duplicated text's key in the low 22 bits. Masking bounds the broadcast size.
    """
    masked_key = F.col("text_key").bitwiseAND(HASH_FILTER_MASK)
    hash_filter = F.broadcast(
        materialize(
            texts.where("copies > 1").select(masked_key.alias("mesh")).distinct()
        )
    )
    unique, candidates = (
        keyed.join(hash_filter, masked_key == F.col("mesh"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(
        materialize(first_per_group(candidates, ["text_key"], ["doc_id"]))
    ).select("text_key", "text")


def _with_bands(vectors: pa.Table, banding: LSHSettings) -> pa.Table:
    """Add the LSH band hashes as packed binary (``bands``) and as a list (``buckets``).

    A text's ``private`` (unshared) weight is sampled as one extra shingle.
    """
    sampler = Sampler(banding.bands * banding.rows)
    bands = np.empty((len(vectors), banding.bands), np.int64)
    for row, vector in enumerate(vectors.to_pylist()):
        shingles = np.frombuffer(vector["shingles"], np.int64)
        weights = np.frombuffer(vector["weights"], np.float32)
        if private_weight := vector["private"]:
            shingles = np.append(shingles, vector["text_key"])
            weights = np.append(weights, np.float32(private_weight))
        bands[row] = combine_hashes(
            [
                np.arange(banding.bands),
                *sampler(shingles, weights).reshape(banding.rows, -1),
            ]
        )
    offsets = np.arange(len(vectors) + 1) * banding.bands
    buckets = pa.ListArray.from_arrays(offsets, bands.ravel())
    return vectors.append_column(
        "bands", pack_arrays(bands.ravel(), offsets)
    ).append_column("buckets", buckets)


def _verified_components(vectors: DataFrame, threshold: float) -> DataFrame:
    groups = _build_candidate_groups(vectors)
    tiled = materialize(
        skew_safe_join(
            groups,
            materialize(groups.groupBy("hub").agg(_tile_count().alias("tiles"))),
            "hub",
            "text_key",
        )
    )
    hashed_tile = F.pmod("text_key", "tiles")
    tile_ids = F.when(
        F.col("text_key") == F.col("hub"), index_array(F.col("tiles"))
    ).otherwise(F.array(hashed_tile))
    assignments = tiled.select(
        "hub",
        "text_key",
        F.col("text_key").alias("root"),
        F.explode(tile_ids).alias("tile"),
    )
    components = connected_components(
        _verify_candidate_edges(assignments, vectors, threshold)
    )

    large_groups = tiled.where("tiles > 1")
    if large_groups.isEmpty():
        return components
    with_roots = large_groups.join(
        components.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    assignments = _assign_unmatched_to_tiles(
        materialize(with_roots.withColumn("root", F.coalesce("root", "text_key")))
    )
    return connected_components(
        components.union(_verify_candidate_edges(assignments, vectors, threshold))
    )


def _build_candidate_groups(vectors: DataFrame) -> DataFrame:
    """Return ``hub``, ``text_key`` and ``size`` (in shingles) for each member of each candidate group.

    A bucket's hub is the text with the lowest ratio of private to shared weight.
    """
    entries = vectors.select(
        F.explode("buckets").alias("bucket"),
        "text_key",
        (F.octet_length("weights") / 4).alias("size"),
        (F.col("private") / F.col("shared")).alias("oddness"),
    )
    hub_key = F.min_by(
        "text_key", F.floor(F.col("oddness") * 1024) + F.col("text_key") / 2.0**64
    ).alias("hub")
    hubs = materialize(
        entries.groupBy("bucket")
        .agg(hub_key, F.count("*").alias("texts"))
        .where("texts > 1")
    )
    return materialize(
        skew_safe_join(entries, hubs, "bucket", "text_key")
        .select("hub", "text_key", "size")
        .distinct()
    )


def _assign_unmatched_to_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles for a blocked cross join between each group and its texts outside the largest cluster."""
    cluster_sizes = members.groupBy("hub", "root").count()
    largest_clusters = materialize(
        cluster_sizes.groupBy("hub").agg(
            F.max(F.struct("count", "root"))["root"].alias("main")
        )
    )
    unmatched = materialize(
        skew_safe_join(members, largest_clusters, "hub", "text_key").where(
            "root != main"
        )
    )
    lane_counts = materialize(
        unmatched.groupBy("hub").agg(_tile_count().alias("lanes"))
    )

    def assign_tiles(df: DataFrame, lane_ids: Column, tile_ids: Column) -> DataFrame:
        with_lanes = skew_safe_join(df, lane_counts, "hub", "text_key").withColumn(
            "lane", F.explode(lane_ids)
        )
        tiled = with_lanes.select(
            "hub",
            "text_key",
            "root",
            "lane",
            "tiles",
            F.explode(tile_ids).alias("tile"),
        )
        return tiled.select(
            "hub",
            "text_key",
            "root",
            (F.col("lane") * F.col("tiles") + F.col("tile")).alias("tile"),
        )

    unmatched_tiles = assign_tiles(
        unmatched,
        F.array(F.pmod(F.xxhash64("text_key"), "lanes")),
        index_array(F.col("tiles")),
    )
    return unmatched_tiles.union(
        assign_tiles(
            members, index_array(F.col("lanes")), F.array(F.pmod("text_key", "tiles"))
        )
    ).distinct()


def _tile_count() -> Column:
    return F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_SHINGLES))


def _verify_candidate_edges(
    assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return find_spanning_edges(tile, threshold)

    tiled_vectors = assignments.join(vectors.drop("buckets"), "text_key")
    return materialize(
        tiled_vectors.groupBy("hub", "tile").applyInArrow(
            verify_tile, "one long, other long"
        )
    )
