"""Distributed connected components by iterative graph contraction.

In each iteration, a task receives the full neighbourhoods of a subset of nodes, finds their local
components and picks a root for each. Only edges between different roots carry over to the next
iteration. Roots are picked in a new pseudo-random order each time, so every iteration eliminates a
constant fraction of the nodes regardless of topology, and even long paths converge quickly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, first, row_number

from freshjoin.llm.arrays import mix64
from freshjoin.llm.tasks import Columns, map_partitions
from freshjoin.operators.joins import join_parents
from freshjoin.runtime import ScratchSpace

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` with its `component`, the id of a representative node.

    Args:
        edges: `node` and `neighbour`, two different non-null `bigint`s, in one or both directions.
        scratch: checkpoints each iteration as a table, so losing an executor only requires
            rerunning that executor's tasks.
        edges_per_task: the approximate number of edges a task holds at a time. The number of tasks
            decreases as the graph shrinks.
    """
    edges, metrics = scratch.measure(edges, "count(*) AS links")
    iterations: list[DataFrame] = []
    while not iterations or metrics["links"]:
        num_tasks = metrics["links"] // edges_per_task + 1
        assignments = _assign_components(
            edges, num_tasks, edges_per_task, seed=len(iterations)
        )
        assignments, metrics = scratch.measure(
            assignments, "count_if(root != component) AS links"
        )
        iterations.append(assignments.filter("is_first").select("node", "component"))
        edges = (
            assignments.filter("root != component")
            .select("root", "component")
            .distinct()
        )
        edges = edges.toDF("node", "neighbour")

    components = iterations.pop()
    for prev_components in reversed(iterations):
        parents = {"component": components.toDF("component", "merged")}
        joined = join_parents(prev_components, parents, "left", row_id="node")
        components = scratch.keep(
            joined.selectExpr("node", "nvl(merged, component) AS component")
        )
    return components


def _assign_components(
    edges: DataFrame, num_tasks: int, edges_per_task: int, seed: int
) -> DataFrame:
    """Return every task-local `root` of each `node`, with one selected as its `component`."""
    both_directions = expr(
        "inline(array(struct(node, neighbour), (neighbour node, node neighbour)))"
    )
    # Rebalancing splits a high-degree node's edges across tasks, which only costs an extra edge.
    neighbourhoods = (
        edges.select(both_directions).hint("rebalance", "node").coalesce(num_tasks)
    )
    # Sort in a total order so that a retried task picks the same roots.
    local_roots = map_partitions(
        neighbourhoods.sortWithinPartitions("node", "neighbour"),
        partial(_find_local_roots, rows_at_once=2 * edges_per_task, seed=seed),
        "node bigint, root bigint, has_its_links boolean",
    )
    node_window = Window.partitionBy("node").orderBy(desc("has_its_links"), "root")
    component_columns = {
        "component": first("root").over(node_window),
        "is_first": row_number().over(node_window) == 1,
    }
    return local_roots.withColumns(component_columns).coalesce(num_tasks)


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], rows_at_once: int, seed: int
) -> Iterator[Columns]:
    for edges in _coalesce_batches(batches, rows_at_once):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["neighbour"].to_numpy()]
        )
        priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _find_min_reachable_nodes(*inverse.reshape(2, -1), len(nodes))
        yield {
            "node": nodes,
            "root": nodes[roots],
            "has_its_links": first_indices < len(edges),
        }


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_rows`. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
