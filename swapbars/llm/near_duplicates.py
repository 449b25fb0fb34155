"""Cluster near-duplicate documents using bottom-k MinHash sketches from a single hash function.

1. Documents with identical shingle sets are deduplicated to one representative.
2. An inverted index buckets documents by sketch value. With prefix filtering, a document is indexed only under its
   rarest values, but enough of them to share a bucket with every sketch that could pass step 4.
3. Each document is first compared with one pivot, the most typical member of its buckets. This connects a large cluster
   of near duplicates in linear time. Members that remain unconnected are compared in tiles of two bounded-size blocks.
4. In both passes, the union-sketch estimate selects which texts to fetch, and the full shingle sets verify the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm.components import connected_components
from swapbars.llm.frames import RowKeys, materialize
from swapbars.llm.sketches import SKETCH_SCHEMA, SimilarityConfig
from swapbars.scale.joins import join_group_aggregates
from swapbars.scale.scratch import StagingSlot, scratch_scope

# A document counts towards the block size once per this many shingles, rounded up.
_SHINGLES_PER_DOCUMENT = 1024


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    A document without words has no shingles and never matches another. Null ids sort last, and rows that share an id
    are each evaluated on their own text. ``block_size`` bounds memory per task and does not affect the result.

    Returns ``doc_id, n_shingles, component_id, kept``, where ``kept`` is true if ``doc_id`` equals ``component_id``.
    """
    clusters = _cluster_documents(RowKeys(docs), config, block_size)
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, the one with the smallest id."""
    keys = RowKeys(docs)
    canonical_keys = (
        _cluster_documents(keys, config, block_size)
        .filter("key = keeper")
        .select("key")
    )
    rows = docs.select(keys.column, F.struct("*").alias("row")).join(
        canonical_keys.hint("shuffle_hash"), "key", "semi"
    )
    return (rows if keys.are_ids else rows.dropDuplicates(["key"])).select("row.*")


def _cluster_documents(
    keys: RowKeys, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each row's ``key, doc_id, n_shingles``, plus the id and key of its cluster's canonical row."""
    texts, result_slot = keys.texts(), StagingSlot()
    with scratch_scope():
        sketches = materialize(texts.mapInArrow(config.sketch, SKETCH_SCHEMA))
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
        representatives = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min(sort_key).alias("first"))
        )
        nodes = materialize(
            sketches.select("key", "n_shingles", "sketch").join(
                representatives.select("first.key"), "key", "semi"
            )
        )
        edges = _find_duplicate_edges(
            _assign_candidate_buckets(nodes, config),
            texts.select("key", "text"),
            config,
            block_size,
        )

        components = (
            representatives.withColumn("node", F.col("first.key"))
            .join(connected_components(edges), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        if keys.are_ids:
            canonical_docs = components.select("fingerprint", "root", "root")
        else:
            first_per_component = components.groupBy("root").agg(
                F.min("first").alias("best")
            )
            canonical_docs = join_group_aggregates(
                components, first_per_component, ["root"]
            ).select("fingerprint", "best.doc_id", "best.key")
        members = sketches.join(
            canonical_docs.toDF("fingerprint", "component_id", "keeper"),
            "fingerprint",
            "left",
        ).select(
            "key",
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.explode(
                F.array_repeat(F.coalesce("keeper", "key"), F.col("copies").cast("int"))
            ).alias("keeper"),
        )
        return materialize(members, result_slot)


def _assign_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes that may have a match, with their buckets (``lists``) and pivot score (``typical``).

    Uses prefix filtering: two sketches that share m values still share one after each drops its m - 1 most frequent
    values. This keeps boilerplate out of the index. Values that occur only once need no bucket.
    """
    postings = nodes.select(
        "key", F.size("sketch").alias("size"), F.explode("sketch").alias("value")
    )
    shared_values = materialize(
        postings.groupBy("value")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    min_matches = F.get(F.lit(config.least_matches().tolist()), F.col("size"))
    rarest_values = F.slice(
        F.sort_array("shared").value, 1, F.size("shared") - min_matches + 1
    )
    bucket_assignments = (
        postings.join(shared_values.hint("shuffle_hash"), "value")
        .groupBy("key", "size")
        .agg(
            F.collect_list(F.struct("frequency", "value")).alias("shared"),
            F.sum("frequency").alias("typical"),
        )
        .filter(F.size("shared") >= min_matches)
        .select("key", "typical", F.sort_array(rarest_values).alias("lists"))
    )
    return materialize(nodes.join(bucket_assignments, "key"))


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return verified edges ``a, b`` that yield the same connected components as all near-duplicate pairs."""
    postings = nodes.select("key", "typical", F.explode("lists").alias("value"))
    pivots = materialize(
        postings.groupBy("value").agg(
            F.min(F.struct(-F.col("typical"), "key")).alias("pivot")
        )
    )
    pivot_pairs = (
        postings.join(pivots, "value")
        .groupBy("key")
        .agg(F.min("pivot").key.alias("pivot"))
        .filter("key != pivot")
    )
    pair_tiles = (
        pivot_pairs.select(
            F.col("key").alias("tile"),
            F.posexplode(F.array("pivot", "key")).alias("side", "key"),
        )
        .join(nodes.drop("lists", "typical"), "key")
        .withColumns({"label": F.col("key"), "earlier": F.array().cast("array<long>")})
    )
    pivot_edges = _compare_within_tiles(pair_tiles, texts, config)

    labelled_nodes = nodes.join(
        pivot_edges.toDF("key", "label"), "key", "left"
    ).withColumn("label", F.coalesce("label", "key"))
    return pivot_edges.union(
        _compare_within_tiles(
            _build_comparison_tiles(labelled_nodes, pivots, block_size), texts, config
        )
    )


def _build_comparison_tiles(
    labelled_nodes: DataFrame, pivots: DataFrame, block_size: int
) -> DataFrame:
    """Split each bucket with multiple labels into blocks, and pair the blocks into tiles for pairwise comparison.

    Members already linked to the bucket's pivot go into separate blocks, and two such blocks are never paired.
    """
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT).alias("weight")
    members = materialize(
        labelled_nodes.select("key", "label", weight, F.explode("lists").alias("value"))
        .join(pivots, "value")
        .select(
            "value",
            "key",
            "label",
            "weight",
            (F.col("label") == F.col("pivot.key")).alias("linked"),
        )
    )

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_size),
            F.count_if(condition),
        )

    is_linked = F.col("linked")
    block_counts = materialize(
        members.groupBy("value")
        .agg(
            count_blocks(~is_linked).alias("n_loose"),
            count_blocks(is_linked).alias("n_linked"),
            (F.min("label") != F.max("label")).alias("divided"),
        )
        .filter("divided")
    )
    key_hash = F.xxhash64("key")
    block_id = F.when(
        is_linked, F.col("n_loose") + F.pmod(key_hash, "n_linked")
    ).otherwise(F.pmod(key_hash, "n_loose"))
    n_paired_blocks = F.col("n_loose") + F.when(is_linked, 0).otherwise(
        F.col("n_linked")
    )
    return (
        members.join(block_counts, "value")
        .select(
            "key",
            "label",
            "value",
            block_id.alias("side"),
            n_paired_blocks.alias("n_partners"),
        )
        .join(labelled_nodes.select("key", "n_shingles", "sketch", "lists"), "key")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .select(
            F.xxhash64(
                "value", F.least("side", "partner"), F.greatest("side", "partner")
            ).alias("tile"),
            "side",
            "key",
            "label",
            "n_shingles",
            "sketch",
            F.slice(
                "lists", 1, F.array_position("lists", F.col("value")).cast("int") - 1
            ).alias("earlier"),
        )
    )


def _compare_within_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from tile members to the first member of the same tile that they are connected to."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "side", "key")

    candidates = partition_by_tile(
        tiles.withColumn("side", F.col("side").cast("long"))
    ).mapInArrow(config.estimate, "tile long, side long, key long")
    candidate_texts = texts.join(candidates.hint("shuffle_hash"), "key")
    return materialize(
        partition_by_tile(candidate_texts).mapInArrow(config.verify, "a long, b long")
    )
