"""Group near-duplicate documents using MinHash LSH, exact verification and connected components.

Buckets are never capped or expanded into all pairs:

1. Documents with the same shingle set are deduplicated into one *node*.
2. Each node that shares a bucket is compared with one *leader*, the most central node in any of its buckets.
   This resolves a tight cluster of any size with one comparison per member.
3. If a bucket still spans several clusters, its *outliers* (nodes outside the main cluster) are compared with all
   other members. This runs in *tiles*, pairs of blocks of bounded size, which emit only edges that merge clusters.
4. Alternating large-star and small-star steps compute connected components from the edges.

Every comparison checks the signatures first and then the full shingle sets. Only step 3 is superlinear:
its cost is the number of outliers in a bucket times the size of that bucket.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerlake.llm.corpus import (
    DOCUMENT_COLUMNS,
    parse_arrow_schema,
    digest,
    deduplicate_texts,
    map_rows,
    text_or_empty,
    to_record_batch,
    utf8_of,
    working_tables,
)
from tickerlake.llm.minhash import MinHash, ShingleSets
from tickerlake.operators.components import connected_components
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.sources.scratch import materialize

BLOCK_SHINGLES = 2**18
# A node counts as at least this many shingles, which also bounds the number of nodes per block.
_MIN_NODE_WEIGHT = 512
_EDGES_SCHEMA = "node long, other long"


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and text digest ``text_id``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. A text without
    words matches nothing. Null ids sort last, so ``component_id`` is null only if all ids in the group are null.
    Ties for the smallest id are broken by text digest, and duplicate rows get the same result.
    """
    minhash = minhash or MinHash()
    hashed_docs = docs.select(
        "doc_id", digest(text_or_empty()).alias("text_id"), "text"
    )
    fingerprint_schema = "n_shingles long, set_id binary, buckets array<long>"
    with working_tables(docs.sparkSession, "near-duplicates") as checkpoint:
        fingerprints = checkpoint(
            map_rows(
                hashed_docs,
                ["doc_id", "text_id"],
                minhash.fingerprint,
                [utf8_of()],
                fingerprint_schema,
            )
        )
        nodes = checkpoint(_deduplicate_shingle_sets(fingerprints))
        members = checkpoint(_find_shared_bucket_members(nodes))
        node_leaders = _select_leaders(members).join(
            nodes.select("node", "n_shingles", "first.text_id"), "node"
        )
        candidates = checkpoint(
            deduplicate_texts(docs).join(node_leaders, "text_id").drop("text_id")
        )
        clusters = checkpoint(_compare_with_leaders(candidates, minhash))
        tile_assignments = _assign_tiles(
            checkpoint(
                members.select("node", "bucket").join(
                    _assign_blocks(clusters, block_shingles), "node"
                )
            )
        )
        edges = _compare_in_tiles(
            skew_splittable_join(
                tile_assignments, candidates.select("node", "text"), ["node"]
            ),
            minhash,
        )
        components = connected_components(edges.union(clusters.select("node", "part")))
        return materialize(
            _label_components(fingerprints, nodes, components), "near-duplicate-groups"
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    keep: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Return the ``keep`` columns of one document per group, taking the minimum row if several share its id and text."""
    representative_keys = (
        near_duplicate_groups(docs, minhash)
        .filter("kept")
        .select(struct("doc_id", "text_id").alias("identity"))
    )
    join_key = struct("doc_id", digest(text_or_empty()).alias("text_id")).alias(
        "identity"
    )
    unique_docs = (
        docs.select(join_key, struct(*keep).alias("row"))
        .groupBy("identity")
        .agg(F.min("row").alias("row"))
    )
    return unique_docs.join(representative_keys, "identity", "left_semi").select(
        "row.*"
    )


def _representative_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")


def _deduplicate_shingle_sets(fingerprints: DataFrame) -> DataFrame:
    """Return one row per shingle set. The ``node`` id is nondeterministic, so checkpoint the result before use."""
    set_attributes = [
        first(column).alias(column) for column in ("n_shingles", "buckets")
    ]
    shingle_sets = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(_representative_sort_key()).alias("first"), *set_attributes)
    )
    return shingle_sets.withColumn("node", monotonically_increasing_id())


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return skew_splittable_join(members, shared_buckets, ["bucket"])


def _select_leaders(members: DataFrame) -> DataFrame:
    """Return each node's ``centrality`` (total size of its buckets) and ``leader`` (most central node in them)."""
    centralities = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    scored_members = members.join(centralities, "node")
    bucket_leaders = scored_members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("best")
    )
    return (
        skew_splittable_join(scored_members, bucket_leaders, ["bucket"])
        .groupBy("node", "centrality")
        .agg(F.max("best")["node"].alias("leader"))
    )


def _compare_with_leaders(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Set each candidate's cluster id, ``part``, to its leader if they match, else itself. Clusters are connected."""

    def assign_cluster(
        node: int, text: bytes, leader: int, leader_text: bytes
    ) -> tuple[int]:
        matches_leader = node != leader and len(
            ShingleSets(minhash, [text, leader_text]).similar(0, np.array([1]))
        )
        return (leader if matches_leader else node,)

    leaders = candidates.select(
        col("node").alias("leader"), col("text").alias("leader_text")
    )
    pairs = skew_splittable_join(candidates, leaders, ["leader"])
    input_cols = [col("node"), utf8_of(), col("leader"), utf8_of("leader_text")]
    return map_rows(
        pairs,
        ["node", "leader", "centrality", "n_shingles"],
        assign_cluster,
        input_cols,
        "part long",
    )


def _assign_blocks(clusters: DataFrame, block_shingles: int) -> DataFrame:
    """Split each leader's nodes into matched and unmatched block groups (``home``), each with its block count."""
    keyed_nodes = clusters.withColumn(
        "name", xxhash64("leader", col("part") == col("leader"))
    )
    total_weight = F.sum(greatest("n_shingles", lit(_MIN_NODE_WEIGHT)))
    block_counts = keyed_nodes.groupBy("name").agg(
        ceil(total_weight / block_shingles).alias("blocks")
    )
    block_group = struct("name", "blocks").alias("home")
    return skew_splittable_join(keyed_nodes, block_counts, ["name"]).select(
        "node", "part", "centrality", block_group
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that any two clusters that share a bucket are compared.

    Buckets only determine which block groups are paired. A large group is not exploded into blocks until the end.
    """
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            (F.min("part") < F.max("part")).alias("is_divided"),
            F.max(struct("centrality", "part"))["part"].alias("main_part"),
        )
        .filter("is_divided")
    )
    bucket_groups = (
        skew_splittable_join(members, unresolved_buckets, ["bucket"])
        .groupBy("bucket", "home")
        .agg(bool_or(col("part") != col("main_part")).alias("has_strays"))
    )
    outlier_groups = bucket_groups.filter("has_strays").select(
        "bucket", col("home").alias("other")
    )
    group_pairs = skew_splittable_join(bucket_groups, outlier_groups, ["bucket"])
    # Groups with outliers pair with every group. Those without appear on one side only, so add the reverse pair.
    forward_pair = struct("home", "other")
    reverse_pair = struct(col("other").alias("home"), col("home").alias("other"))
    symmetric_pairs = when(col("has_strays"), array(forward_pair)).otherwise(
        array(forward_pair, reverse_pair)
    )
    paired_members = skew_splittable_join(
        members,
        group_pairs.select("bucket", inline(symmetric_pairs)),
        ["bucket", "home"],
    )
    block_id = xxhash64("home.name", pmod(xxhash64("node"), col("home.blocks")))
    return (
        paired_members.select("node", "part", block_id.alias("block"), "other")
        .distinct()
        .withColumn("number", explode(sequence(lit(0), col("other.blocks") - 1)))
        .withColumn(
            "tile", sort_array(array("block", xxhash64("other.name", "number")))
        )
        .select(
            col("tile")[0].alias("low_block"),
            col("tile")[1].alias("high_block"),
            "block",
            "node",
            "part",
        )
    )


def _compare_in_tiles(seats: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a spanning forest of each tile's matches, so a tile emits fewer rows than it reads.

    ``seats`` holds the node-to-tile assignments along with each node's text.
    """
    schema = parse_arrow_schema(_EDGES_SCHEMA)

    def build_spanning_forest(key: tuple, tile: pa.Table) -> pa.Table:
        nodes, clusters, blocks = (
            tile[column].to_numpy().copy() for column in ("node", "part", "block")
        )
        shingle_sets = ShingleSets(minhash, tile["text"].to_pylist())
        in_low_block, is_pending = (blocks == block.as_py() for block in key)
        edges = []
        for i in np.flatnonzero(in_low_block):
            is_pending[i] = False
            for j in shingle_sets.similar(
                i, np.flatnonzero(is_pending & (clusters != clusters[i]))
            ):
                if clusters[j] != clusters[i]:
                    clusters[clusters == clusters[j]] = clusters[i]
                    edges.append((nodes[i], nodes[j]))
        return pa.Table.from_batches([to_record_batch(edges, schema)])

    return (
        seats.withColumn("text", utf8_of())
        .groupBy("low_block", "high_block")
        .applyInArrow(build_spanning_forest, _EDGES_SCHEMA)
    )


def _label_components(
    fingerprints: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    set_roots = nodes.join(components, "node", "left").select(
        "set_id", "first", coalesce("root", "node").alias("root")
    )
    representatives = set_roots.groupBy("root").agg(F.min("first").alias("head"))
    labelled_sets = skew_splittable_join(set_roots, representatives, ["root"]).select(
        "set_id", "head"
    )
    representative = coalesce("head", _representative_sort_key())
    return skew_splittable_join(fingerprints, labelled_sets, ["set_id"], "left").select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == _representative_sort_key()).alias("kept"),
        "text_id",
    )
