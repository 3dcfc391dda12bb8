"""Mergeable approximate distinct counts using HyperLogLog sketches."""

# Log2 of the number of registers per sketch, giving a standard error of 0.8%.
_REGISTER_BITS = 14


def fingerprint(value: str) -> str:
    """Return a 64-bit hash of a value of any type, including empty strings. Nulls are preserved.

    Compute it in a projection before the aggregation, where Spark applies code generation.
    """
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def distinct_sketch(fingerprints: str) -> str:
    """Aggregate a column of fingerprints into a HyperLogLog sketch."""
    return f"hll_sketch_agg({fingerprints}, {_REGISTER_BITS})"


def distinct_estimate(sketch: str) -> str:
    """Estimate the distinct count from a sketch."""
    return f"hll_sketch_estimate({sketch})"
