"""Helpers for half-open ``[start, end)`` spans within a text."""

from collections.abc import Iterable

SPANS = "array<struct<start:long,end:long>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def from_structs(spans: list[dict] | None) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans or ()]
