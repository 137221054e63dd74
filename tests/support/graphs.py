"""A naive reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
