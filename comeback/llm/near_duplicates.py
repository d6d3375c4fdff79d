"""Remove near duplicates using a chosen-path set similarity join on word shingles.

1. Sketch each text once and keep one representative per distinct shingle set.
2. Bucket similar sets into small leaves using chosen-path trees (see `chosen_path`).
3. Compare all signatures within each leaf to form candidate groups.
4. Recompute shingles for the candidates only, and verify each group on its full sets.
5. Compute connected components over the verified edges.

Leaves emit groups and groups emit one edge per member, so no stage outputs all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from comeback.llm import arrays, chosen_path, shingles
from comeback.llm.frames import (
    join_with_auto_broadcast,
    select_id_and_text,
    materialize_parquet,
    treat_repeats,
    anti_join,
)
from comeback.operators.components import EDGES_PER_CHUNK, connected_components
from comeback.workspace import checkpoint

_SKETCH_FIELDS = (
    "doc_id long, n_shingles long, digest binary, signature binary, roots array<long>"
)
# Number of roots whose oversized nodes are searched for large near-duplicate clusters.
_CROWD_ROOTS = 4
# Groups with more than two blocks' worth of shingles are verified one block pair at a time.
_SHINGLES_PER_BLOCK = 1_500_000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    # Minimum Jaccard similarity for two shingle sets to match.
    threshold: float = 0.75
    shingle_words: int = 5
    # Target recall for pairs at the threshold and deep in the trees. Sets the number of trees.
    recall: float = 0.999
    # Nodes up to this size are compared exhaustively.
    leaf_size: int = 1000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )


def _build_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    n_roots = chosen_path.count_root_tokens(config.threshold, config.recall)
    shingle_size = config.shingle_words

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            shingle_sets = shingles.shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | shingles.sketches(shingle_sets, n_roots)
            )

    return materialize_parquet(
        texts.mapInArrow(sketch_batches, _SKETCH_FIELDS), "shingle_sketches"
    )


def _candidate_groups(leaves: DataFrame, threshold: float) -> DataFrame:
    """Assign documents connected by similar signatures within a leaf to a candidate `group`."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in arrays.rebatch_by_group(batches, "leaf"):
            ids, labels, sizes = (
                batch[c].to_numpy() for c in ("doc_id", "label", "n_shingles")
            )
            signatures = arrays.get_column_bytes(batch["signature"]).values.reshape(
                len(batch), -1
            )
            is_candidate = np.zeros(len(batch), bool)
            min_ids = ids.copy()
            for leaf in groups:
                maybe_similar = shingles.may_be_similar(
                    signatures[leaf], sizes[leaf], threshold
                )
                for rows in shingles.iter_components(
                    maybe_similar & (labels[leaf, None] != labels[leaf])
                ):
                    is_candidate[leaf][rows], min_ids[leaf][rows] = (
                        True,
                        ids[leaf][rows].min(),
                    )
            projected = batch.select(["doc_id", "n_shingles", "tile"])
            yield projected.append_column("first", pa.array(min_ids)).filter(
                is_candidate
            )

    leaf_key = xxhash64("node", "tile").alias("leaf")
    return (
        leaves.select(leaf_key, "tile", "doc_id", "label", "n_shingles", "signature")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(
            find_candidates, "doc_id long, n_shingles long, tile long, first long"
        )
        # Most trees find nearly the same groups. Merge them by minimum doc_id to shuffle less data.
        .select(xxhash64("first", "tile").alias("group"), "doc_id", "n_shingles")
        .distinct()
    )


def _find_verified_edges(
    texts: DataFrame, leaves: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Verify each leaf's candidates on full shingle sets and return spanning edges `(a, b)`."""
    threshold = config.threshold
    shingle_size = config.shingle_words

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            shingle_sets = shingles.shingle_sets(batch["text"], shingle_size).lists()
            serialized = pa.array([hashes.tobytes() for hashes in shingle_sets])
            yield batch.select(["doc_id", "groups"]).append_column(
                "shingles", serialized
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, groups in arrays.rebatch_by_group(batches, "group"):
            data, offsets = arrays.get_column_bytes(batch["shingles"])
            shingle_sets = arrays.Ragged(data.view(np.uint64), offsets // 8).lists()
            ids = batch["doc_id"].to_numpy()
            min_ids = ids.copy()
            for group in groups:
                for rows in shingles.iter_components(
                    shingles.are_similar(shingle_sets[group], threshold)
                ):
                    min_ids[group][rows] = ids[group][rows].min()
            yield pa.record_batch({"a": min_ids, "b": ids}).filter(min_ids != ids)

    block_fraction = greatest(
        lit(1 / config.leaf_size), col("n_shingles") / _SHINGLES_PER_BLOCK
    )
    n_blocks = greatest(
        lit(2), F.ceil(F.sum(block_fraction).over(Window.partitionBy("group")))
    )
    block_id = pmod(xxhash64("group", "doc_id"), "blocks")
    block_pairs = chosen_path.block_pair_keys(block_id, col("blocks"))
    candidates = checkpoint(
        _candidate_groups(leaves, threshold)
        .withColumn("blocks", n_blocks)
        .select("doc_id", "group", explode(block_pairs).alias("pair"))
        .groupBy("doc_id")
        .agg(collect_set(xxhash64("group", "pair")).alias("groups"))
    )
    return checkpoint(
        join_with_auto_broadcast(texts, candidates, ["doc_id"])
        .mapInArrow(
            compute_shingles, "doc_id long, groups array<long>, shingles binary"
        )
        .select(explode("groups").alias("group"), "doc_id", "shingles")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(verify_candidates, "a long, b long")
        .distinct()
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each `doc_id` in `links` with its `label`, the minimum ID in its component."""
    # There are far fewer edges than documents. Coalescing to full-size chunks minimizes passes.
    edges = links.coalesce(max(1, ceil(links.count() / EDGES_PER_CHUNK)))
    members = connected_components(
        edges.select(*(col(endpoint).cast("string") for endpoint in "ab"))
    )
    members = members.select(col("node").cast("long").alias("doc_id"), "component")
    labels = checkpoint(
        members.groupBy("component").agg(F.min("doc_id").alias("label"))
    )
    return join_with_auto_broadcast(members, labels, ["component"]).select(
        "doc_id", "label"
    )


def _link_similar_sets(
    texts: DataFrame, distinct_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return near-duplicate edges between the representatives of distinct shingle sets."""
    root_nodes = distinct_sets.select(
        "doc_id", posexplode("roots").alias("root", "node")
    )
    # Most documents land in singleton root nodes, so filter them out before shuffling signatures.
    shared_nodes = checkpoint(
        root_nodes.groupBy("node").agg(count("*").alias("size")).where("size > 1")
    )
    # Materialize so the cluster, large-node and small-node branches don't each re-explode roots.
    assignments = materialize_parquet(
        join_with_auto_broadcast(root_nodes, shared_nodes, ["node"]), "shared_places"
    )
    assignments = assignments.withColumn("tile", lit(0).cast("long"))
    signatures = distinct_sets.select("doc_id", "n_shingles", "signature")
    members = assignments.join(signatures, "doc_id").withColumn("label", col("doc_id"))
    is_large = col("size") > config.leaf_size
    if shared_nodes.where(is_large).isEmpty():
        return _find_verified_edges(texts, members, config)

    # Split large nodes into hash buckets, which overlap enough across roots to connect a cluster.
    bucket = pmod(xxhash64("node", "doc_id"), F.ceil(col("size") / config.leaf_size))
    bucketed = members.where(is_large & (col("root") < _CROWD_ROOTS)).withColumn(
        "tile", bucket
    )
    clusters = checkpoint(
        _label_components(_find_verified_edges(texts, bucketed, config))
    )
    # Join cluster labels once per set rather than once per (set, root) pair.
    labelled = materialize_parquet(
        join_with_auto_broadcast(signatures, clusters, ["doc_id"], "left"),
        "labelled_sets",
    )
    members = assignments.join(labelled, "doc_id").withColumn(
        "label", coalesce("label", "doc_id")
    )
    columns = ("node", "doc_id", "label", "n_shingles", "signature")
    large_nodes = members.where(is_large).select(*columns)
    subtree_leaves = chosen_path.assign_leaves(
        large_nodes, config.threshold, config.leaf_size
    )
    leaves = (
        members.where(~is_large).select(*columns, "tile").unionByName(subtree_leaves)
    )
    return _find_verified_edges(texts, leaves, config).union(
        clusters.select("label", "doc_id")
    )


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    A text's shingle set contains its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased; a shorter text is a single shingle. `component_id` is the minimum `doc_id` in the
    connected component, and that document is the one kept. All matches are verified on full sets.

    Rows whose text is null or has no words never match and are always kept. The same applies to
    rows with a null `doc_id`, whose component is null. Duplicate rows get identical results. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs)
    sketches = _build_sketches(texts, config)
    is_comparable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    distinct_sets = materialize_parquet(
        sketches.where(is_comparable)
        .groupBy("digest", "n_shingles", "signature", "roots")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        "shingle_sets",
    )
    # Deduplicate first: candidates join to texts on doc_id, so duplicate rows would inflate groups.
    deduped_texts = treat_repeats(
        texts.dropna(subset="doc_id"), lambda duplicates: duplicates.distinct()
    )
    labels = checkpoint(
        _label_components(_link_similar_sets(deduped_texts, distinct_sets, config))
    )
    digest_labels = checkpoint(
        join_with_auto_broadcast(distinct_sets, labels, ["doc_id"], "left")
        .where((col("copies") > 1) | col("label").isNotNull())
        .select("digest", coalesce("label", "doc_id").alias("label"))
    )
    component_id = when(is_comparable, coalesce("label", "doc_id")).otherwise(
        col("doc_id")
    )
    return join_with_auto_broadcast(
        sketches.drop("signature", "roots"), digest_labels, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all columns unchanged.

    If several rows share a kept `doc_id`, only the one whose text sorts first is retained.
    """
    doc_id = col("doc_id").cast("long")
    ids_to_dedupe = checkpoint(
        find_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where("doc_id IS NOT NULL AND (rows > 1 OR NOT kept)")
    )
    unique_docs = anti_join(docs, ids_to_dedupe.select("doc_id"), doc_id=doc_id)
    kept_duplicate_ids = ids_to_dedupe.where("kept").select("doc_id")
    if kept_duplicate_ids.isEmpty():
        return unique_docs
    rows = docs.select(doc_id, struct("text").alias("order"), struct("*").alias("row"))
    rows_by_id = join_with_auto_broadcast(rows, kept_duplicate_ids, ["doc_id"]).groupBy(
        "doc_id"
    )
    return unique_docs.union(
        rows_by_id.agg(min_by("row", "order").alias("row")).select("row.*")
    )
