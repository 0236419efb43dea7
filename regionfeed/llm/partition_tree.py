"""A tree of learned partitions whose depth grows with the corpus to keep leaves small.

Each internal node has its own router, fitted on a bounded sample of the vectors in its subtree. A
partition is identified by its path, such as ``/3/17``, and its probability for a query is the
product of the probabilities along that path. The root router is shipped in the task closure. All
other routers are stored in tables and grouped with their rows in blocks, so neither a large number
of routers nor a large partition overloads a single process.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.llm.routing import Router
from regionfeed.scratch import materialize, materialize_and_count

_ROUTING_BATCH_ROWS = 1024
# A partition above this fraction of its parent's rows is mostly duplicates and is not split again.
_MAX_PARENT_FRACTION = 0.75

# Takes a block of rows, their log probabilities for each child and the child partition sizes.
# Returns the rows to route to the next level and the child index of each.
RoutingStep = Callable[[pa.Table, np.ndarray, np.ndarray], tuple[pa.Table, np.ndarray]]


class Node(NamedTuple):
    router: Router
    sizes: Mapping[str, int]


@dataclass(frozen=True)
class PartitionTree:
    """The root node and a materialized ``(part, router, sizes)`` table for each level below it."""

    root: Node
    levels: list[DataFrame]

    def probe(
        self, queries: DataFrame, min_log_chance: float, min_rows: int
    ) -> DataFrame:
        """Pair each ``(vec_id, embedding)`` with every leaf ``part`` that meets ``min_log_chance``.

        The next most probable leaves are added until the selected leaves contain ``min_rows`` rows
        or none remain.
        """
        with_quota = queries.withColumn("owed", F.lit(min_rows).cast("long"))
        probes = self._descend(
            with_quota, partial(_route_above_threshold, min_log_chance)
        )
        return probes.select("vec_id", "embedding", "part")

    def log_chances(self, pairs: DataFrame) -> DataFrame:
        """Add ``log_chance``, the target leaf's log probability, to each ``(vec_id, embedding, target)``."""
        return self._descend(pairs, _route_to_target).drop("part")

    def _descend(self, df: DataFrame, step: RoutingStep) -> DataFrame:
        df = _route_through_root(
            df.withColumn("log_chance", F.lit(0.0)), self.root, step
        )
        for level in self.levels:
            df = _route_through_level(materialize(df), level, step)
        return df


def build_partition_tree(
    vectors: DataFrame, sample_rows: int, sample_rows_per_part: int
) -> tuple[PartitionTree, DataFrame]:
    """Build a tree from non-empty ``(vec_id, embedding)`` data and assign each row a ``part``.

    Returns the tree and the materialized rows. Partitions with more than ``sample_rows`` rows are
    split recursively. Every level is materialized, so call this inside a scratch scope.
    """
    fit = partial(_fit_router, sample_rows, sample_rows_per_part)
    router = fit(sample_vectors(vectors, sample_rows))
    assigned = materialize(
        _route_through_root(vectors, Node(router, {}), _route_to_most_probable)
    )
    sizes = materialize(assigned.groupBy("part").count())
    root = Node(router, dict(sizes.collect()))
    levels = []
    is_oversized = F.col("count") > sample_rows
    oversized, n_oversized = materialize_and_count(sizes.filter(is_oversized))
    while n_oversized:
        routers = materialize(
            _fit_partition_routers(assigned, oversized, sample_rows, fit)
        )
        unsized_level = routers.withColumn(
            "sizes", F.create_map().cast("map<string, long>")
        )
        assigned = materialize(
            _route_through_level(assigned, unsized_level, _route_to_most_probable)
        )
        parent = F.regexp_replace("part", r"/[0-9]+\z", "")
        part_counts = assigned.groupBy("part").count().withColumn("parent", parent)
        children = materialize(
            part_counts.join(oversized.toDF("parent", "parent_count"), "parent")
        )
        size_by_child = F.map_from_entries(F.collect_list(F.struct("part", "count")))
        sizes = children.groupBy("parent").agg(size_by_child).toDF("part", "sizes")
        levels.append(materialize(routers.join(sizes, "part")))
        has_shrunk = F.col("count") <= _MAX_PARENT_FRACTION * F.col("parent_count")
        oversized, n_oversized = materialize_and_count(
            children.filter(is_oversized & has_shrunk).select("part", "count")
        )
    return PartitionTree(root, levels), assigned


def sample_vectors(vectors: DataFrame, n_rows: int) -> pa.Table:
    """Return a deterministic pseudo-random sample, sorted by ``vec_id``."""
    return (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(n_rows)
        .toArrow()
        .sort_by("vec_id")
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pa.chunked_array(
        embeddings if hasattr(embeddings, "chunks") else [embeddings]
    )
    flat = values.combine_chunks().flatten().to_numpy()
    return flat.astype(np.float64).reshape(len(embeddings), -1)


def count_blocks(df: DataFrame, block_rows: int, output_col: str) -> DataFrame:
    """Return the number of blocks needed for each ``part``, in the column ``output_col``."""
    return df.groupBy("part").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias(output_col)
    )


def _fit_router(
    sample_rows: int, sample_rows_per_part: int, sample: pa.Table
) -> Router:
    points = as_matrix(sample.sort_by("vec_id")["embedding"][:sample_rows])
    return Router.fit(points, -(-len(points) // sample_rows_per_part))


def _fit_partition_routers(
    assigned: DataFrame,
    oversized: DataFrame,
    sample_rows: int,
    fit: Callable[[pa.Table], Router],
) -> DataFrame:
    """Return ``(part, router)`` for each oversized partition. Only sampled rows reach the fitting task."""

    def fit_partition(sample: pa.Table) -> pa.Table:
        return pa.table(
            {"part": sample["part"][:1], "router": [fit(sample).to_bytes()]}
        )

    is_sampled = F.pmod(F.xxhash64("vec_id", "part"), F.col("count")) < sample_rows
    samples = assigned.join(oversized, "part").filter(is_sampled).drop("count")
    return samples.groupBy("part").applyInArrow(
        fit_partition, "part string, router binary"
    )


def _route_through_root(df: DataFrame, root: Node, step: RoutingStep) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_ROWS):
                block = pa.table(batch.slice(start, _ROUTING_BATCH_ROWS))
                yield from _route_block(block, root, step).to_batches()

    root_rows = df.withColumn("part", F.lit(""))
    return root_rows.mapInArrow(route_batches, root_rows.schema)


def _route_through_level(
    df: DataFrame, level: DataFrame, step: RoutingStep
) -> DataFrame:
    """Route the materialized ``df`` down one level. Rows already at a leaf pass through unchanged."""
    columns = df.columns

    def route_group(group: pa.Table) -> pa.Table:
        is_node = group["router"].is_valid()
        block = group.filter(pc.invert(is_node)).select(columns)
        if not len(block):
            return block
        (node,) = group.select(["router", "sizes"]).filter(is_node).to_pylist()
        return _route_block(
            block, Node(Router.from_bytes(node["router"]), dict(node["sizes"])), step
        )

    block_counts = count_blocks(df, _ROUTING_BATCH_ROWS, "blocks")
    internal_parts = materialize(
        block_counts.join(level.select("part"), "part", "semi")
    )
    n_blocks = F.col("blocks")
    internal_rows = df.join(internal_parts, "part").withColumn(
        "block", F.pmod(F.hash("vec_id"), n_blocks)
    )
    block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    nodes = level.join(internal_parts, "part").withColumn("block", block_ids)
    groups = internal_rows.unionByName(nodes, allowMissingColumns=True).groupBy(
        "part", "block"
    )
    routed = groups.applyInArrow(route_group, df.schema)
    return routed.unionByName(df.join(internal_parts, "part", "anti"))


def _route_block(block: pa.Table, node: Node, step: RoutingStep) -> pa.Table:
    parent = block["part"][0].as_py()
    paths = [f"{parent}/{child}" for child in range(node.router.n_parts)]
    sizes = np.array([node.sizes.get(path, 0) for path in paths])
    routed, children = step(
        block, node.router.log_chances(as_matrix(block["embedding"])), sizes
    )
    return _replace_columns(routed, part=np.array(paths)[children])


def _replace_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    for name, values in columns.items():
        index = table.column_names.index(name)
        field = table.field(name)
        table = table.set_column(index, field, pa.array(values, field.type))
    return table


def _route_to_most_probable(
    block: pa.Table, log_probs: np.ndarray, sizes: np.ndarray
) -> tuple:
    return block, log_probs.argmax(axis=1)


def _route_to_target(
    block: pa.Table, log_probs: np.ndarray, sizes: np.ndarray
) -> tuple:
    depth = block["part"][0].as_py().count("/") + 1
    children = np.array(
        [int(path.split("/")[depth]) for path in block["target"].to_pylist()]
    )
    path_log_probs = (
        block["log_chance"].to_numpy() + log_probs[np.arange(len(block)), children]
    )
    return _replace_columns(block, log_chance=path_log_probs), children


def _route_above_threshold(
    threshold: float, block: pa.Table, log_probs: np.ndarray, sizes: np.ndarray
) -> tuple:
    """Route rows to children that meet ``threshold`` or are needed to fill the row quota.

    Path probability never increases with depth, so a child below the threshold has no leaf above it.
    """
    path_log_probs = block["log_chance"].to_numpy()[:, None] + log_probs
    # Allocate each query's remaining row quota (``owed``) to its most probable children first.
    order = np.argsort(-log_probs, axis=1, kind="stable")
    preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
    sorted_quotas = np.clip(
        block["owed"].to_numpy()[:, None] - preceding_rows, 0, sizes[order]
    )
    quotas = np.take_along_axis(sorted_quotas, np.argsort(order, axis=1), axis=1)
    rows, children = np.nonzero(
        ((path_log_probs >= threshold) & (sizes > 0)) | (quotas > 0)
    )
    selected = block.take(rows)
    return (
        _replace_columns(
            selected,
            log_chance=path_log_probs[rows, children],
            owed=quotas[rows, children],
        ),
        children,
    )
