"""N-gram Jaccard self-join and near-duplicate removal using MinHash LSH.

1. Compute a sketch of each text. All texts with the same n-gram set collapse into one *node*.
2. Shuffle nodes by band hash. Nodes that share a bucket with another node are candidates.
3. Group similar candidates and pack them into *blocks* of bounded size. Two blocks that share a
   bucket form a *tile*, as does each block with itself. Every candidate pair therefore belongs to
   exactly one tile, regardless of how many bands it shares, and bucket sizes are not capped.
4. Compare the nodes in each tile on their full n-gram sets and emit one row per node, with its link
   count and the minimum node it is connected to. Individual pairs are never shuffled.
5. Compute connected components over these rows to get the clusters.

Only candidate texts are shuffled, and exact duplicates take linear time. An *oversized group* of m
nodes in the same buckets would need about (m / `block_nodes`)^2 / 2 tiles, so it is first reduced
by linear passes, none of which loses a link:

- Nodes that only share a passage have too many unique n-grams to be linked, and are pruned.
- Nodes close enough to the group's centre are guaranteed to be linked, so their links are only counted.
- Deduplication does not need link counts, so it connects the group along a tree of tiles instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import ceil_div, floor_div, integer_range, or_default
from landfall.llm.batches import apply_in_chunks
from landfall.llm.columns import document_key
from landfall.llm.components import connected_components
from landfall.llm.grouped import (
    broadcast_if_small,
    shuffle_partitions,
    with_group_aggregates,
)
from landfall.llm.minhash import (
    Banding,
    in_core,
    min_connected_nodes,
    majority_values,
    ngram_sets,
    jaccard_matrix,
    sketch,
)
from landfall.operators.joins import salted_join, union_by_name
from landfall.operators.partitions import repartition_small_input
from landfall.session import materialize

# Up to this many blocks, an all-pairs comparison costs little more than pruning.
_FEW_BLOCKS = 4
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `ngram`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are compared without normalization. A pair exactly at the threshold is found with probability
    `recall` using at most `max_hashes` hashes; more similar pairs are more likely to be found. A block
    holds about `block_nodes` texts or `block_ngrams` n-grams, whichever limit is reached first.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_nodes: int = 1024
    block_ngrams: int = 1 << 20


def _key() -> Column:
    return document_key(F.col("doc_id"), F.col("text"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = Banding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    @F.arrow_udf("struct<digest binary, size bigint, buckets array<bigint>>")
    def minhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: sketch(chunk, similarity.ngram, banding), texts, _CHUNK_BYTES
        )

    sketches = repartition_small_input(docs.select("doc_id", "text")).select(
        _key().alias("key"), minhash("text").alias("of")
    )
    return materialize(sketches.select("key", "of.*"), "sketches")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct n-gram set, with its `node` id, minimum `key` and row count (`copies`)."""
    distinct_sketches = (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "buckets")),
        )
    )
    return materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with shared `buckets`, with their group id (`home`) and the block capacity they use (`room`).

    A node's group id is the minimum random rank across all nodes in its buckets. Near duplicates
    therefore end up in the same group, and the members of a large bucket span only a few groups.
    """
    node_buckets = nodes.select(
        "node", F.xxhash64("digest").alias("rank"), F.explode("buckets").alias("bucket")
    )
    aggs = {"members": (F.sum, F.lit(1)), "home": (F.min, "rank")}
    candidates = (
        with_group_aggregates(
            node_buckets, "bucket", "node", aggs, having=F.col("members") > 1
        )
        .groupBy("node")
        .agg(F.min("home").alias("home"), F.collect_list("bucket").alias("buckets"))
        .join(nodes.drop("buckets"), "node")
    )
    effective_size = F.greatest(
        "size", F.lit(similarity.block_ngrams // similarity.block_nodes)
    )
    return materialize(
        candidates.withColumns({"room": effective_size, "is_settled": F.lit(False)}),
        "candidates",
    )


def _assign_blocks(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each group into blocks, adding the block count (`shares`) and block index (`share`)."""
    sized_df = with_group_aggregates(
        candidates, "home", "node", {"home_room": (F.sum, "room")}
    )
    num_blocks = ceil_div(F.col("home_room"), similarity.block_ngrams)
    return materialize(
        sized_df.withColumns(
            {"shares": num_blocks, "share": F.pmod(F.hash("digest"), num_blocks)}
        ),
        "blocks",
    )


def _block(home: Column, share: Column) -> Column:
    return F.struct(home.alias("home"), share.alias("share"))


def _with_partner_blocks(placed: DataFrame) -> DataFrame:
    """Add a `partners` column listing the blocks of every group that shares a bucket with the node.

    Nodes in a resolved group (`is_settled`) do not need to be compared with each other.
    """
    own_group = F.struct("home", "shares")
    node_buckets = placed.select("node", "home", F.explode("buckets").alias("bucket"))
    group_buckets = placed.select(
        own_group.alias("other"), F.explode("buckets").alias("bucket")
    ).distinct()
    shared_buckets = with_group_aggregates(
        group_buckets,
        "bucket",
        "other",
        {"homes": (F.sum, F.lit(1))},
        F.col("homes") > 1,
    )
    partner_groups = (
        salted_join(node_buckets, shared_buckets, ["bucket"], ["node"], "inner")
        .where(F.col("other.home") != F.col("home"))
        .groupBy("node")
        .agg(F.collect_set("other").alias("visited"))
    )

    def list_blocks(group: Column) -> Column:
        return F.transform(
            integer_range(F.lit(0), group["shares"]),
            lambda share: _block(group["home"], share),
        )

    groups = F.array_append(
        F.coalesce("visited", F.array()), F.when(~F.col("is_settled"), own_group)
    )
    return placed.join(partner_groups, "node", "left").withColumn(
        "partners", F.flatten(F.transform(groups, list_blocks))
    )


def _with_text(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Join nodes to their document `text`. Duplicate document rows produce duplicate node rows."""
    return docs.select(_key().alias("key"), "text").join(
        broadcast_if_small(nodes), "key"
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `key`, `text` and `extra_cols` for the given nodes, deduplicated by key."""
    return _with_text(nodes.select("key", *extra_cols), docs).dropDuplicates(["key"])


def _build_tiles(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Replicate each node and its text to every tile formed by its own block and one of its `partners`."""
    node_blocks = placed.select(
        "key",
        "node",
        "copies",
        _block(F.col("home"), F.col("share")).alias("own"),
        "partners",
    )
    own_block = F.col("own")
    other_block = F.col("other")
    return (
        texts.join(node_blocks, "key")
        .withColumn("other", F.explode("partners"))
        .select(
            F.struct(
                F.least(own_block, other_block), F.greatest(own_block, other_block)
            )
            .cast("string")
            .alias("tile"),
            (own_block <= other_block).alias("is_left"),
            (own_block >= other_block).alias("is_right"),
            "node",
            "copies",
            "text",
        )
    )


def _verified(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the linked document count (`links`) and minimum connected node (`least`) per tile and linked `node`."""

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        sets = ngram_sets(tile["text"].combine_chunks(), similarity.ngram)
        sides = [
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        ]
        is_linked = (
            jaccard_matrix(*([sets[i] for i in side] for side in sides))
            >= similarity.threshold
        )
        if np.array_equal(*sides):
            is_linked = np.triu(is_linked, 1)
        left, right = (
            side[indexes] for side, indexes in zip(sides, np.nonzero(is_linked))
        )
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        columns = {
            "node": nodes,
            "least": min_connected_nodes(nodes, left, right),
            "links": link_counts.astype(np.int64),
        }
        return pa.table(
            {name: values[link_counts > 0] for name, values in columns.items()}
        )

    # An explicit partition count stops AQE from coalescing by byte size, which understates a tile's compute cost.
    grouped_tiles = tiles.repartition(shuffle_partitions(tiles), "tile").groupBy("tile")
    return materialize(
        grouped_tiles.applyInArrow(verify, "node bigint, least bigint, links bigint"),
        "links",
    )


def _is_oversized() -> Column:
    return F.col("shares") > _FEW_BLOCKS


def _prune_isolated_nodes(
    docs: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes in oversized groups that cannot reach the threshold, then reassign blocks.

    A node's similarity to any candidate is at most the fraction of its n-grams that occur in another
    node. N-grams are counted across the oversized groups and all nodes that share a bucket with them.
    """

    @F.arrow_udf("array<bigint>")
    def distinct_ngrams(texts: pa.Array) -> pa.Array:
        def extract_ngrams(chunk: pa.Array) -> pa.Array:
            sets = ngram_sets(chunk, similarity.ngram)
            return pa.array(
                [ngrams.view(np.int64) for ngrams in sets], pa.list_(pa.int64())
            )

        return apply_in_chunks(extract_ngrams, texts, _CHUNK_BYTES)

    node_buckets = placed.select(
        "key", "node", "shares", F.explode("buckets").alias("bucket")
    )
    hot_bucket_nodes = with_group_aggregates(
        node_buckets,
        "bucket",
        "node",
        {"has_crowd": (F.max, _is_oversized())},
        F.col("has_crowd"),
    )
    unique_counts = (
        _with_text(hot_bucket_nodes.select("key", "node").distinct(), docs)
        .select("node", F.explode(distinct_ngrams("text")).alias("ngram"))
        .groupBy("ngram")
        .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
        .where("node = last_node")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    upper_bound = (F.col("size") - or_default("private", 0)) / F.col("size")
    candidates = placed.join(unique_counts, "node", "left").where(
        ~_is_oversized() | (upper_bound >= similarity.threshold)
    )
    return _assign_blocks(
        materialize(candidates.drop("private", "home_room"), "candidates"), similarity
    )


def _reassign_blocks(
    placed: DataFrame, resolved_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Move `resolved_nodes` into one resolved group per `root`, then reassign blocks."""
    updates = {
        "home": F.nvl2("root", F.xxhash64("root"), "home"),
        "is_settled": F.isnotnull("root"),
    }
    regrouped_df = placed.join(
        resolved_nodes.select("node", "root"), "node", "left"
    ).withColumns(updates)
    return _assign_blocks(
        materialize(regrouped_df.drop("root", "home_room"), "candidates"), similarity
    )


def _compute_centres(
    docs: DataFrame, oversized_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each block with its group's `centre`: the n-grams in a majority of the first block's nodes."""

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = majority_values(
            ngram_sets(block["text"].combine_chunks(), similarity.ngram)
        )
        return pa.table(
            {
                "home": block["home"][:1],
                "shares": block["shares"][:1],
                "centre": [centre.tobytes()],
            }
        )

    first_blocks = _get_node_texts(
        docs, oversized_df.where("share = 0"), "home", "shares"
    ).groupBy("home")
    centres = materialize(
        first_blocks.applyInArrow(
            compute_centre, "home bigint, shares bigint, centre binary"
        ),
        "centres",
    )
    return centres.select(
        "home",
        F.explode(integer_range(F.lit(0), F.col("shares"))).alias("share"),
        "centre",
    )


def _resolve_core_links(
    docs: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Count links among the nodes near each oversized group's centre without pairwise comparison.

    Return the reassigned blocks and these links. The choice of centre only affects performance:
    nodes outside the core are still compared with all of their candidates.
    """

    def filter_core_nodes(block: pa.Table, centres: pa.Table) -> pa.Table:
        members = block.select(["home", "node", "copies"])
        if not (len(block) and len(centres)):
            return members[:0]
        centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
        sets = ngram_sets(block["text"].combine_chunks(), similarity.ngram)
        return members.filter(in_core(sets, centre, similarity.threshold))

    oversized_df = placed.where(_is_oversized())
    blocks = _get_node_texts(
        docs, oversized_df, "node", "copies", "home", "share"
    ).groupBy("home", "share")
    cogrouped = blocks.cogroup(
        _compute_centres(docs, oversized_df, similarity).groupBy("home", "share")
    )
    cores = materialize(
        cogrouped.applyInArrow(
            filter_core_nodes, "home bigint, node bigint, copies bigint"
        ),
        "cores",
    )
    resolved_nodes = with_group_aggregates(
        cores,
        "home",
        "node",
        {"root": (F.min, "node"), "core_copies": (F.sum, "copies")},
    )
    links = resolved_nodes.selectExpr(
        "node", "root AS least", "core_copies - copies AS links"
    )
    return _reassign_blocks(placed, resolved_nodes, similarity), materialize(
        links, "links"
    )


def _resolve_oversized_groups(
    docs: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Connect nodes in oversized groups without an all-pairs comparison; return the new blocks and links.

    Each block is compared only with itself and its neighbours in a binary tree. Any resulting cluster
    larger than one block becomes its own resolved group. The remaining nodes are still compared with
    all of their candidates, so the final clusters are unchanged.
    """
    oversized_df = placed.where(_is_oversized())
    block_index = F.col("share")
    tree_indexes = F.array(
        floor_div(block_index - 1, 2),
        block_index,
        2 * block_index + 1,
        2 * block_index + 2,
    )
    neighbours = F.filter(
        tree_indexes, lambda index: (index >= 0) & (index < F.col("shares"))
    )
    partners = F.transform(neighbours, lambda index: _block(F.col("home"), index))
    links = _verified(
        _build_tiles(
            _get_node_texts(docs, oversized_df),
            oversized_df.withColumn("partners", partners),
        ),
        similarity,
    )

    clusters = oversized_df.select("node", "room").join(
        connected_components(links.select("node", "least")), "node"
    )
    is_large = F.col("class_room") > similarity.block_ngrams
    large_clusters = with_group_aggregates(
        clusters, "root", "node", {"class_room": (F.sum, "room")}, is_large
    )
    return _reassign_blocks(placed, large_clusters, similarity), links


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, counts_links: bool
) -> DataFrame:
    """Return each row's `key`, plus `original`, `leader`, `class_size` and `links` for linked rows."""
    sketches = _compute_sketches(docs, similarity)
    nodes = _build_nodes(sketches)
    placed = _assign_blocks(_find_candidates(nodes, similarity), similarity)
    resolved_links = None
    if not placed.where(_is_oversized()).isEmpty():
        placed = _prune_isolated_nodes(docs, placed, similarity)
        if not placed.where(_is_oversized()).isEmpty():
            resolve_fn = (
                _resolve_core_links if counts_links else _resolve_oversized_groups
            )
            placed, resolved_links = resolve_fn(docs, placed, similarity)
    links = union_by_name(
        [
            _verified(
                _build_tiles(
                    _get_node_texts(docs, placed), _with_partner_blocks(placed)
                ),
                similarity,
            ),
            resolved_links,
        ]
    )

    roots = connected_components(links.select("node", "least"))
    node_stats = (
        links.unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    linked_nodes = (
        nodes.join(node_stats, "node", "left")
        .select(
            "digest",
            "copies",
            F.col("key").alias("original"),
            F.coalesce("root", "node").alias("root"),
            (or_default("links", 0) + F.col("copies") - 1).alias("links"),
        )
        .where("links > 0")
    )
    aggs = {"leader": (F.min, "original"), "class_size": (F.sum, "copies")}
    clusters = with_group_aggregates(
        materialize(linked_nodes, "linked"), "root", "digest", aggs
    )
    return salted_join(sketches.select("key", "digest"), clusters, ["digest"], ["key"])


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by the similarity of their full `text`, returning one row per input row.

    `n_links` is the number of other rows that meet the threshold, including exact duplicates.
    `class_id` is the minimum `doc_id` in the row's connected component, and `class_size` is the
    component's row count. `copy_of` is the minimum id with an identical n-gram set.

    A text shorter than one n-gram is linked only to texts with the same words. A null or blank text
    has no links and forms its own cluster. Repeated rows count as ordinary duplicates, and null ids
    sort last. Only `doc_id` and `text` are read. Empty input produces empty output.
    """
    return _cluster_documents(docs, similarity, counts_links=True).select(
        "key.doc_id",
        F.coalesce("leader", "key")["doc_id"].alias("class_id"),
        or_default("links", 0).alias("n_links"),
        or_default("class_size", 1).alias("class_size"),
        F.coalesce("original", "key")["doc_id"].alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` cluster, preserving all columns.

    Repeated rows are deduplicated, but all null and blank texts are kept. Empty input produces empty output.
    """
    clustered_df = _cluster_documents(docs, similarity, counts_links=False)
    members = clustered_df.dropna(subset="leader").groupBy("key", "leader").count()
    is_canonical = F.col("key") == F.col("leader")
    duplicate_keys = broadcast_if_small(
        members.where(~is_canonical | (F.col("count") > 1)).select(
            "key", is_canonical.alias("leads")
        )
    )
    keyed_df = docs.select(F.struct("*").alias("row"), _key().alias("key"))
    deduplicated_df = keyed_df.join(
        duplicate_keys.where("leads"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        keyed_df.join(duplicate_keys, "key", "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )
