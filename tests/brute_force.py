"""Brute-force reference implementations of the library's distributed operations."""

from collections import defaultdict
from collections.abc import Iterable

from hailgrid.crosscheck import with_shared_views
from tests.comparing import connect


def exact(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and the shared views, and return its rows."""
    return connect(data_dir).sql(with_shared_views(sql)).fetchall()


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group values by key, preserving input order."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph given its edges."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = frozenset(
                [*components.get(src, [src]), *components.get(dst, [dst])]
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
