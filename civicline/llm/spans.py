"""Text replacement using code point spans."""

from collections.abc import Iterable, Mapping


def replace_spans(
    text: str, spans: Iterable[Mapping[str, int]], replacement: str = ""
) -> str:
    """Replace each span with `replacement`, merging overlaps. `spans` must be sorted by `start`."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], replacement]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
