"""Brute-force reference implementations for logic that SQL cannot express."""

from collections import defaultdict


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def connected_sets(memberships):
    """Map each node to its connected component, given (node, key) pairs where a shared non-null key links nodes."""
    components = {node: frozenset([node]) for node, _ in memberships}
    for nodes in group_by_key(
        (key, node) for node, key in memberships if key is not None
    ).values():
        merged = frozenset().union(*(components[node] for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def path_to_root(parents, node):
    """Return the path from a node to its root, stopping early if a cycle is found."""
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
