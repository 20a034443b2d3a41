"""Expressions for computing entropy, in bits, from class counts."""

# Round gains so that floating-point summation order cannot affect tie-breaking between splits.
GAIN_DIGITS = 12


def impurity_agg(count: str, condition: str = "true") -> str:
    """Build an aggregate for the total count times the class entropy, given one row per class.

    It uses only sums, so it supports map-side aggregation and needs no second pass for class
    proportions. Rows where `condition` is false add to the total but contribute no entropy term.
    """
    agg_filter = f"FILTER (WHERE {condition} AND {count} > 0)"
    return f"coalesce(sum({count}) {agg_filter} * log2(sum({count})) - sum({count} * log2({count})) {agg_filter}, 0)"


def rounded_gain(gain: str) -> str:
    return f"round({gain}, {GAIN_DIGITS})"
