"""Random forests stored as node tables. Small forests are scored in a UDF, and large ones with a block join."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.operators.arrays import LEAF, SplitTree, to_matrix
from cardsift.runtime import run_concurrently, materialize
from cardsift.schema import FEATURES, NODE_SCHEMA
from cardsift.sources.parts import LARGE_CELL_PARQUET_OPTIONS

# Maximum number of nodes held in memory per process (80 MB), unless a single tree has more.
NODES_PER_GROUP = 2_000_000

# Approximate block sizes for joining a large forest with the rows. A tree is never split across blocks.
NODES_PER_BLOCK = 250_000
ROWS_PER_BLOCK = 60_000

_TREE_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class ForestModel:
    """An in-memory random forest whose leaves hold the fraud rate of their training rows."""

    family: ClassVar[str] = "forest"

    tree_no: np.ndarray
    node_no: np.ndarray
    splits: SplitTree
    fraud_share: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> ForestModel:
        """Build a forest from ``NODE_SCHEMA`` rows in any order."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_no = nodes["tree_no"].to_numpy()
        node_no = nodes["node_no"].to_numpy()
        tree_key = tree_no.astype(np.int64) << 32
        left, right = (
            np.searchsorted(
                tree_key + node_no, tree_key + nodes[side].fill_null(0).to_numpy()
            ).astype(np.int32)
            for side in ("left_no", "right_no")
        )
        axis = pc.index_in(nodes["feature"], pa.array(FEATURES))
        if axis.null_count != nodes["feature"].null_count:
            raise ValueError(
                "The forest splits on a column that isn't one of the features"
            )
        splits = SplitTree(
            axis.fill_null(LEAF).to_numpy(), nodes["threshold"].to_numpy(), left, right
        )
        return cls(tree_no, node_no, splits, nodes["fraud_share"].to_numpy())

    def to_nodes(self) -> pa.Table:
        """Convert to ``NODE_SCHEMA`` rows. Only internal nodes have a split, and only leaves a ``fraud_share``."""
        is_leaf = self.splits.axis == LEAF
        left, right = (
            self.node_no[np.where(is_leaf, 0, side)]
            for side in (self.splits.left, self.splits.right)
        )
        split_columns = (
            np.array(FEATURES, object)[self.splits.axis],
            self.splits.threshold,
            left,
            right,
        )
        columns = [
            self.tree_no,
            self.node_no,
            *(pa.array(column, mask=is_leaf) for column in split_columns),
        ]
        return pa.table(
            [*columns, pa.array(self.fraud_share, mask=~is_leaf)],
            schema=to_arrow_schema(NODE_SCHEMA),
        )

    def node_rows(self, spark: SparkSession) -> DataFrame:
        """Return the nodes in their storage format.

        Rows are generated in a task, as a local relation would be embedded in the plan and copied by each transformation.
        """
        return spark.range(1, numPartitions=1).mapInArrow(
            lambda _: iter(self.to_nodes().to_batches()), NODE_SCHEMA
        )

    def cut_back(self, n_trees: int, max_depth: int | None) -> ForestModel:
        """Prune a newly trained forest to its first ``n_trees`` trees and to ``max_depth``.

        Trees are independent and splits are chosen greedily, so the result is identical to a forest trained
        with these limits.
        """
        axis = self.splits.axis.copy()
        keep_mask = np.zeros(len(self.node_no), bool)
        level = np.flatnonzero(self.node_no == 0)[:n_trees]
        depth = 0
        while len(level) and depth != max_depth:
            keep_mask[level] = True
            parents = level[axis[level] != LEAF]
            level = np.concatenate(
                [self.splits.left[parents], self.splits.right[parents]]
            )
            depth = depth + 1
        keep_mask[level], axis[level] = True, LEAF
        new_index = np.cumsum(keep_mask) - 1
        left = new_index[self.splits.left[keep_mask]]
        right = new_index[self.splits.right[keep_mask]]
        splits = SplitTree(
            axis[keep_mask], self.splits.threshold[keep_mask], left, right
        )
        return ForestModel(
            self.tree_no[keep_mask],
            self.node_no[keep_mask],
            splits,
            self.fraud_share[keep_mask],
        )

    def probability(self, features: Mapping[str, str]) -> Column:
        """Build the fraud probability column from the feature SQL expressions.

        Thousands of nodes are too many for code generation, so the node arrays are sent to the tasks in a UDF.
        """

        @F.arrow_udf("double")
        def forest_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(columns)))

        return forest_probability(*(F.expr(features[name]) for name in FEATURES))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the mean leaf probability across trees for each row of a feature matrix."""
        roots, features = np.flatnonzero(self.node_no == 0), np.asfortranarray(features)
        return sum(
            self.fraud_share[self.splits.leaves_of(features, root)] for root in roots
        ) / len(roots)


@dataclass(frozen=True)
class StoredForest:
    """A DataFrame-backed forest too large to load. ``tree_groups`` lists the trees that tasks load together."""

    family: ClassVar[str] = ForestModel.family

    nodes: DataFrame
    tree_groups: tuple[tuple[int, ...], ...]
    max_depth: int | None = None

    def node_rows(self, spark: SparkSession) -> DataFrame:
        """Return the nodes in their storage format, where only leaves have a ``fraud_share``."""
        if self.max_depth is not None:
            raise ValueError(
                "A large forest is cut back only to be evaluated; grow it with these limits to save it"
            )
        nodes_df = self.nodes.where(F.col("tree_no") <= self.tree_groups[-1][-1])
        return nodes_df.withColumn(
            "fraud_share", F.expr("if(feature IS NULL, fraud_share, NULL)")
        )

    def cut_back(self, n_trees: int, max_depth: int | None) -> StoredForest:
        """Prune a newly trained forest to its first ``n_trees`` trees and to ``max_depth``."""
        groups = (
            tuple(tree_no for tree_no in trees if tree_no < n_trees)
            for trees in self.tree_groups
        )
        return replace(
            self, tree_groups=tuple(filter(None, groups)), max_depth=max_depth
        )

    def with_probability(self, df: DataFrame, features: Mapping[str, str]) -> DataFrame:
        """Add a ``probability`` column to a batch DataFrame."""
        if df.isStreaming:
            raise ValueError(
                "A forest of several groups needs several passes; score the stream batch by batch"
            )
        tagged_df = materialize(df.withColumn("_tag", F.monotonically_increasing_id()))
        predictions_df = predict_by_block_join(
            [self], tagged_df, "_tag", features
        ).toDF("_tag", "_probability")
        scored_df = tagged_df.join(predictions_df.hint("merge"), "_tag")
        return scored_df.withColumn("probability", F.col("_probability")).drop(
            "_tag", "_probability"
        )


Forest = ForestModel | StoredForest


def load_forest(nodes_df: DataFrame, nodes_per_group: int = NODES_PER_GROUP) -> Forest:
    """Load a forest into memory if it is a single tree or fits in one group; otherwise return a ``StoredForest``."""
    nodes_df = nodes_df.select(*NODE_SCHEMA.names)
    groups = []
    remaining_capacity = -1
    node_counts = dict(nodes_df.groupBy("tree_no").count().collect())
    if len(node_counts) == 1 or sum(node_counts.values()) <= nodes_per_group:
        return ForestModel.from_nodes(nodes_df.toArrow())
    for tree_no, n_nodes in sorted(node_counts.items()):
        if n_nodes > remaining_capacity:
            groups.append(())
            remaining_capacity = min(nodes_per_group, NODES_PER_BLOCK)
        groups[-1] += (tree_no,)
        remaining_capacity -= n_nodes
    return StoredForest(nodes_df, tuple(groups))


def predict_by_block_join(
    variants: Sequence[StoredForest],
    df: DataFrame,
    tag: str,
    features: Mapping[str, str],
) -> DataFrame:
    """Return each row's ``tag`` (a non-null integer) and a ``probability_<n>`` per pruned variant of one forest.

    Row blocks are cross joined with tree blocks, so nodes stay on the executors, and all variants share one traversal
    of each tree. Probabilities are summed as fixed-point integers, so the result is independent of summation order.
    """
    limits = [(variant.tree_groups[-1][-1], variant.max_depth) for variant in variants]
    n_trees = [sum(map(len, variant.tree_groups)) for variant in variants]
    scale = 2.0 ** (62 - max(n_trees).bit_length())
    names = [f"probability_{i}" for i in range(len(variants))]

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_no, pairs in _group_by_block(batches):
            points, sums = None, 0
            for _, columns, trees in pairs:
                points = (
                    np.array(_unpickle_cell(columns), float).T
                    if points is None
                    else points
                )
                sums += _sum_leaf_probabilities(
                    _unpickle_cell(trees), points, limits, scale
                )
            yield pa.record_batch(
                {"block_no": [block_no], "sums": [pickle.dumps(sums)]}
            )

    def average_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, records in _group_by_block(batches):
            tags = _unpickle_cell(next(records)[1])
            sums = sum(_unpickle_cell(record[1]) for record in records)
            yield pa.record_batch(
                [tags, *(sums / scale / np.array(n_trees)[:, None])], ["tag", *names]
            )

    row_blocks_df, tree_blocks_df = run_concurrently(
        df.sparkSession,
        lambda: _build_row_blocks(
            df.selectExpr(
                f"bigint({tag})", *(f"{features[name]} AS {name}" for name in FEATURES)
            )
        ),
        lambda: _build_tree_blocks(variants[np.argmax(n_trees)]),
    )
    pairs_df = row_blocks_df.select("block_no", "columns").crossJoin(
        tree_blocks_df.hint("shuffle_replicate_nl")
    )
    partial_sums_df = pairs_df.mapInArrow(
        score_blocks, "block_no long, sums binary"
    ).selectExpr("*", "true")
    combined_df = row_blocks_df.selectExpr(
        "block_no", "tags AS part", "false AS is_sum"
    ).union(partial_sums_df)
    sorted_df = combined_df.repartition("block_no").sortWithinPartitions(
        "block_no", "is_sum"
    )
    return sorted_df.mapInArrow(
        average_probabilities,
        ", ".join(["tag long", *(f"{name} double" for name in names)]),
    )


def _build_row_blocks(df: DataFrame) -> DataFrame:
    """Pack rows of a tag and the features into materialised blocks. 0/1 columns use one byte per value."""

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        tags, *features = pa.Table.from_batches(batches).columns
        columns = [
            values == 1 if np.isin(values, (0, 1)).all() else values
            for values in to_matrix(features).T
        ]
        return pa.record_batch(
            {
                "tags": [pickle.dumps(tags.to_numpy())],
                "columns": [pickle.dumps(columns)],
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    blocks_df = df.mapInArrow(pack_partition, "tags binary, columns binary")
    return materialize(
        blocks_df.withColumn("block_no", F.monotonically_increasing_id()),
        LARGE_CELL_PARQUET_OPTIONS,
    )


def _build_tree_blocks(forest: StoredForest) -> DataFrame:
    """Serialise each tree group into one binary value and materialise the result."""

    def serialize_trees(nodes: pa.Table) -> pa.Table:
        model = ForestModel.from_nodes(nodes)
        roots = np.flatnonzero(model.node_no == 0)
        arrays = [model.tree_no[roots], roots, model.fraud_share, vars(model.splits)]
        return pa.table({"trees": [pickle.dumps(arrays)]})

    when_clauses = " ".join(
        f"WHEN tree_no <= {trees[-1]} THEN {i}"
        for i, trees in enumerate(forest.tree_groups)
    )
    nodes_df = forest.nodes.selectExpr(
        "*", f"CASE {when_clauses} END AS group_no"
    ).where("group_no IS NOT NULL")
    blocks_df = materialize(
        nodes_df.groupBy("group_no").applyInArrow(serialize_trees, "trees binary"),
        LARGE_CELL_PARQUET_OPTIONS,
    )
    return blocks_df.coalesce(
        math.ceil(len(forest.tree_groups) / _TREE_BLOCKS_PER_TASK)
    )


def _sum_leaf_probabilities(
    trees: list,
    points: np.ndarray,
    limits: Sequence[tuple[int, int | None]],
    scale: float,
) -> np.ndarray:
    """Sum each point's leaf probabilities per (last tree, max depth) limit, as integers scaled by ``scale``."""
    tree_nos, roots, fraud_share, split_arrays = trees
    scaled_probabilities = np.rint(np.nan_to_num(fraud_share) * scale).astype(np.int64)
    depths = sorted(
        {depth for _, depth in limits},
        key=lambda depth: math.inf if depth is None else depth,
    )
    splits_by_depth = {
        depth: SplitTree(**split_arrays).cut_at(roots, depth) for depth in depths
    }
    sums = np.zeros((len(limits), len(points)), np.int64)
    for tree_no, root in zip(tree_nos, roots):
        leaves = None
        for depth, splits in splits_by_depth.items():
            leaves = (
                splits.leaves_of(points, root)
                if leaves is None
                else splits.leaves_below(points, leaves)
            )
            for total, (last_tree_no, max_depth) in zip(sums, limits):
                if max_depth == depth and tree_no <= last_tree_no:
                    total += scaled_probabilities.take(leaves)
    return sums


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Group consecutive rows by the block number in their first column."""
    return groupby(
        (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), *batch.columns[1:])
        ),
        itemgetter(0),
    )


def _unpickle_cell(cell: pa.BinaryScalar):
    return pickle.loads(cell.as_buffer())
