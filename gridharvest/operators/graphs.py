"""Root finding and connected components in a logarithmic number of iterations.

Every iteration ends in a checkpoint, so query plans stay short and a lost executor costs at most one iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.operators.scaling import attach
from gridharvest.workspace import checkpointed

# Each iteration multiplies the distance covered by a pointer by this factor.
JUMPS_PER_PASS = 4


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, using pointer jumping.

    `parent` must be null or another node. Nodes that are in a cycle or lead into one are excluded.
    """
    pointers = checkpointed(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        )
    )
    depth_limit, max_depth = 1, 0
    # All nodes with depth < `depth_limit` are resolved. If none is at `depth_limit - 1`, none is deeper either.
    while max_depth == depth_limit - 1:
        next_pointers = pointers.selectExpr(
            "node AS root", "struct(root, depth, done) AS next"
        )
        pending = pointers.filter("NOT done")
        for _ in range(JUMPS_PER_PASS - 1):
            pending = pending.join(next_pointers, "root").selectExpr(
                "node", "next.root", "depth + next.depth AS depth", "next.done"
            )
        pointers = checkpointed(pointers.filter("done").unionByName(pending))
        depth_limit *= JUMPS_PER_PASS
        (max_depth,) = pointers.filter("done").selectExpr("max(depth)").first()
    return pointers.filter("done").drop("done")


def find_connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a `group`, a representative node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into a
    nearby node with a low hash, which shrinks the graph by a constant factor regardless of its shape, until
    no edges remain.

    `materialize` writes each iteration to shared storage. With `workspace.stored`, Spark has size statistics for the
    shrinking graph, so the joins of later iterations use few tasks and no shuffles.
    """
    merge_mappings = []
    edges = materialize(edges.select("a", "b").filter("a != b"))
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(merge_mappings)))
        merge_mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    components = (merge_mappings.pop() if merge_mappings else edges).toDF(
        "node", "group"
    )
    for mapping in reversed(merge_mappings):
        components = (
            mapping.toDF("node", "merged")
            .join(components.toDF("merged", "group"), "merged", "left")
            .selectExpr("node", "coalesce(group, merged) AS group")
        )
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own, whichever is lower, so stars merge in one step."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    min_neighbours = symmetric_edges.groupBy("a").agg(
        *aliased_columns(
            least=f"min(named_struct('rank', xxhash64({seed}, b), 'node', b))"
        )
    )
    first_hops = min_neighbours.selectExpr(
        "a AS node", "least.node AS a", "least AS first"
    )
    return attach(first_hops, min_neighbours, "a").selectExpr(
        "node", "least(first, least).node AS merged"
    )
