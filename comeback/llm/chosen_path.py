"""Tree construction for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples a few MinHash functions and, for each one, buckets its documents into child nodes
by hash value. The sample size is set so that a pair at the similarity threshold shares one child on
average, while less similar pairs quickly separate. Small nodes become leaves, where all pairs are
compared.

Branching cannot split a large cluster of near-duplicates. Documents therefore carry a connected
component `label`, and a node counts as small if few members fall outside its largest component.
Those members are then compared with that component block by block, which takes linear work and
misses no pairs.
"""

from functools import reduce
from itertools import count
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from comeback.llm.frames import join_with_auto_broadcast, uniform
from comeback.llm.shingles import SIGNATURE_BYTES
from comeback.workspace import checkpoint

# The target recall applies to pairs at the threshold whose paths all reach this depth. Most paths
# terminate immediately.
PLANNED_DEPTH = 8
# The size limit for blockwise all-pairs comparison grows by this factor per level, so a node that
# branching fails to shrink becomes a leaf before its rows are replicated too many times.
LEAF_GROWTH = 1.5

_NODE_BYTES = 128


def count_root_tokens(threshold: float, recall: float) -> int:
    """Return the total root-level MinHash count for enough independent trees to reach `recall`."""
    min_fanout, extra_prob = divmod(1 / threshold, 1)
    miss_prob = 0.0
    for _ in range(PLANNED_DEPTH):
        child_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = child_miss_prob**min_fanout * (
            1 - extra_prob + extra_prob * child_miss_prob
        )
    num_trees = ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1
    return ceil(num_trees / threshold)


def block_pair_keys(block: Column, num_blocks: Column) -> Column:
    """Return a symmetric key pairing `block` with each other block in [0, `num_blocks`)."""
    other_blocks = array_remove(sequence(lit(0).cast("long"), num_blocks - 1), block)
    return transform(
        other_blocks, lambda other: xxhash64(sort_array(array(block, other)))
    )


def _expand_child_nodes(members_df: DataFrame, threshold: float) -> DataFrame:
    branches = sequence(lit(1), floor(uniform("node") + 1 / threshold).cast("int"))

    def compute_child_id(branch: Column) -> Column:
        position = pmod(xxhash64("node", branch), lit(SIGNATURE_BYTES)).cast("int") + 1
        return xxhash64("node", branch, substring("signature", position, lit(1)))

    return members_df.withColumn("node", explode(transform(branches, compute_child_id)))


def _assign_tiles(members_df: DataFrame, leaf_size: int) -> DataFrame:
    """Pair each block outside a node's largest component with every other block in the node."""
    outer_blocks, inner_blocks = (
        F.ceil(col(name) / leaf_size) for name in ("outsiders", "insiders")
    )
    in_largest = col("label") == col("crowd")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, outer_blocks + pmod(doc_hash, inner_blocks)).otherwise(
        pmod(doc_hash, outer_blocks)
    )
    num_blocks = when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
    return members_df.withColumn("tile", explode(block_pair_keys(block, num_blocks)))


def assign_leaves(members_df: DataFrame, threshold: float, leaf_size: int) -> DataFrame:
    """Recursively split large nodes and return each member with its leaf `node` and `tile`.

    `members_df` must have `node`, `doc_id`, `label` and `signature` columns. Each (node, tile)
    group holds at most about twice `leaf_size` documents. Nodes with a single label are pruned,
    since their documents are already connected.
    """
    leaf_dfs = []
    for depth in count():
        members_df = checkpoint(members_df)
        node_stats_df = checkpoint(
            members_df.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(
                F.max(struct("count", "label"))["label"].alias("crowd"),
                F.max("count").alias("insiders"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
            .where("outsiders > 0")
        )
        is_leaf = col("outsiders") <= leaf_size * LEAF_GROWTH**depth
        num_nodes, num_to_split = node_stats_df.agg(
            F.count("*"), count_if(~is_leaf)
        ).first()
        joined_df = join_with_auto_broadcast(
            members_df, node_stats_df, ["node"], lookup_bytes=num_nodes * _NODE_BYTES
        )
        leaf_dfs.append(
            _assign_tiles(joined_df.where(is_leaf), leaf_size).select(
                *members_df.columns, "tile"
            )
        )
        if not num_to_split:
            return reduce(DataFrame.unionByName, leaf_dfs)
        members_df = _expand_child_nodes(
            joined_df.where(~is_leaf).select(*members_df.columns), threshold
        )
