"""Seeded random sampling expressions that are deterministic for each row number.

`rand(seed)` depends on the partitioning and on the order of rows within a partition. A hash does
not, so results are reproducible across task retries and cluster sizes.
"""

from throng.functions.literals import literal


def random_bits(seed: int, stream: str, row_no: str) -> str:
    """Generate 64 random bits per row. Different `stream` names produce independent values."""
    return f"xxhash64({seed:d}L, {literal(stream)}, {row_no})"


def uniform(bits: str, low: int | str, high: int | str) -> str:
    """Sample an integer uniformly from `low` to `high`, inclusive."""
    return f"(({low}) + pmod({bits}, CAST({high} AS bigint) - ({low}) + 1))"


def chance(bits: str, probability: float) -> str:
    """Build a predicate that is true with the given probability (a Bernoulli trial)."""
    return f"(shiftrightunsigned({bits}, 11) < {int(probability * 2**53)}L)"
