"""Normalization of the labels used as grouping keys for requests."""

# Expects a normalized borough. False for UNSPECIFIED and null for null, so a filter drops both.
HAS_BOROUGH = "borough != 'UNSPECIFIED'"


def normalize_label(column: str) -> str:
    """Uppercase and trim a label. Tabs and non-breaking spaces are kept for checks to report."""
    return f"upper(trim({column}))"


def normalize_labels(*columns: str) -> list[str]:
    """Return select expressions that apply `normalize_label` to each column, keeping its name."""
    return [f"{normalize_label(column)} AS {column}" for column in columns]
