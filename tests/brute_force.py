"""Brute-force reference implementations of the library's optimized algorithms."""

import re
from collections import defaultdict
from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_components(edges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Return the sorted connected components with at least two nodes, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(sorted(component))
    return sorted(components)


def split_csv_records(text: str) -> list[str]:
    """Split newline-terminated CSV text into records, falling back to a single line where quoting is malformed."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*)'
    return [
        match[0][:-1].removesuffix("\r")
        for match in re.finditer(
            rf"{field_pattern}(?:,{field_pattern})*\r?\n|[^\n]*\n", text
        )
    ]
