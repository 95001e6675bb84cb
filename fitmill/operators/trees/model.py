"""A tree is a dict from node number to node. The root is 1; node k has children 2k and 2k + 1."""

from dataclasses import dataclass

ROOT = 1


@dataclass(frozen=True)
class Split:
    """Rows go left if the feature is at most `threshold`, or is one of `left_categories`."""

    feature: int
    threshold: float | None = None
    left_categories: tuple[int, ...] | None = None


@dataclass(frozen=True)
class Node:
    """A tree node with an optional training row count and squared error. Leaves have no split."""

    prediction: float
    n_rows: int | None = None
    sse: float | None = None
    split: Split | None = None


Tree = dict[int, Node]


def get_node_depth(node_no: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_no.bit_length() - 1


def get_ancestor_at_depth(node_no: int, depth: int) -> int:
    """Return the ancestor of `node_no` at `depth`, or `node_no` itself if it is no deeper."""
    return node_no >> max(0, get_node_depth(node_no) - depth)


def get_leaves_at_depth(tree: Tree, depth: int) -> list[Node]:
    """Return the leaves of the tree truncated at `depth`."""
    leaf_nos = {
        get_ancestor_at_depth(node_no, depth)
        for node_no, node in tree.items()
        if not node.split
    }
    return [tree[node_no] for node_no in sorted(leaf_nos)]


NODE_SCHEMA = (
    "node_no bigint, depth int, n_rows bigint, prediction double, sse double, "
    "feature int, threshold double, left_categories array<int>"
)


def tree_to_rows(tree: Tree) -> list[tuple]:
    """Convert the tree's nodes to rows matching `NODE_SCHEMA`."""
    rows = []
    for node_no, node in sorted(tree.items()):
        split = node.split
        split_fields = (
            (split.feature, split.threshold, split.left_categories)
            if split
            else (None,) * 3
        )
        rows.append(
            (
                node_no,
                get_node_depth(node_no),
                node.n_rows,
                node.prediction,
                node.sse,
                *split_fields,
            )
        )
    return rows
