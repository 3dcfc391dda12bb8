"""Half-up rounding of non-negative values using integer arithmetic.

Floating-point division can round an exact tie the wrong way, and floating-point sums depend on
row order. Published metrics must be deterministic regardless of partitioning, so values are
rounded before they are converted to double.
"""


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Round the ratio of two integers to `decimals` places; null for a zero or null denominator."""
    scale = 10**decimals
    scaled_numerator = f"{2 * scale}L * ({numerator}) + ({denominator})"
    return f"((({scaled_numerator}) div nullif(2L * ({denominator}), 0)) / {scale}D)"


def rounded_percent(part: str, total: str, decimals: int) -> str:
    """Return `part` as a rounded percentage of `total`. Both must be integers."""
    return rounded_ratio(f"100L * ({part})", total, decimals)


def rounded_mean(column: str, decimals: int) -> str:
    """Build a mean aggregate for a column that is already rounded to at most two decimals."""
    return rounded_weighted_mean(column, "1L", decimals)


def rounded_weighted_mean(column: str, weight: str, decimals: int) -> str:
    """Build an aggregate like `rounded_mean`, with each row weighted by `weight`."""
    hundredths = f"bigint(rint({column} * 100))"
    total_weight = f"sum(IF({column} IS NULL, NULL, {weight}))"
    return rounded_ratio(
        f"sum({hundredths} * {weight})", f"100L * {total_weight}", decimals
    )
