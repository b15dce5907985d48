"""Naive reference implementation of connected components."""


def reachable_sets(num_nodes, edges):
    """Return the connected component of each node in ``range(num_nodes)``, as a set that includes the node itself."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
