"""Bloom filter cascade: exact set membership as a column expression, over a known universe of keys.

The first Bloom filter stores the member keys. The second stores the first filter's false positives among the
non-members, the third stores the second's false positives among the members, and so on until a level has none
(Larisch et al., "CRLite", 2017). The size is linear in the member count and only logarithmic in the universe size.
"""

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.errors import TooLarge
from throng.llm.tables import materialize

# The filters are embedded in the query plan and sent to every executor. This fits about five million member keys.
MAX_CASCADE_BYTES = 16 * 1024 * 1024

# Each level after the first has a false positive rate of 1 in 2^4, which keeps the number of levels small.
MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilterLevel:
    number: int
    hashes: int
    bits: bytes

    def lets_through(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = F.substring(F.lit(self.bits), F.shiftright(bit, 3) + 1, 1)
            return F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), bit % 8) == 1

        return F.forall(
            _bit_positions(key, self.number, self.hashes, len(self.bits)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilterLevel, ...]

    @property
    def size(self) -> int:
        return sum(len(level.bits) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Test whether a key from the universe is a member. The first level to reject it stores the opposite set."""
        level_results = (
            F.when(~level.lets_through(key), level.number % 2 == 1)
            for level in self.levels
        )
        return key.isNotNull() & F.coalesce(
            *level_results, F.lit(len(self.levels) % 2 == 1)
        )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates `members_df` from the rest of `universe_df`. Both have one column, `key`.

    Duplicate keys and empty inputs are allowed, and null is never a member. The universe is scanned twice,
    and only the few keys that pass the first level are shuffled. Raises `TooLarge` before building a level
    that would make the cascade exceed `max_bytes`.
    """
    included = materialize(members_df.dropna().distinct())
    excluded_df = universe_df.dropna()
    # Size the first level so that it yields about as many false positives as it has keys.
    universe_ratio = excluded_df.agg(F.approx_count_distinct("key")).first()[0] / max(
        included.figures["rows"], 1
    )
    num_hashes = max(ceil(log2(universe_ratio + 1)), MIN_HASHES)
    cascade = BloomCascade(())
    while num_keys := included.figures["rows"]:
        num_bytes = 8 * ceil(num_keys * num_hashes / log(2) / 64)
        if cascade.size + num_bytes > max_bytes:
            raise TooLarge(f"the cascade needs more than {max_bytes} bytes")
        level = _build_level(included.df, len(cascade.levels), num_hashes, num_bytes)
        false_positives_df = excluded_df.where(level.lets_through(F.col("key")))
        if not cascade.levels:
            false_positives_df = false_positives_df.distinct().subtract(included.df)
        cascade = BloomCascade((*cascade.levels, level))
        included, excluded_df, num_hashes = (
            materialize(false_positives_df),
            included.df,
            MIN_HASHES,
        )
    return cascade


def _build_level(
    keys_df: DataFrame, level_index: int, num_hashes: int, num_bytes: int
) -> BloomFilterLevel:
    """Build one filter. Executors aggregate bits into 64-bit words, and only the words are collected, in pages."""
    pages_df = (
        keys_df.select(
            F.explode(
                _bit_positions(F.col("key"), level_index, num_hashes, num_bytes)
            ).alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS word"))
        .groupBy(F.shiftright("place", 10))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "word"))).alias("words")
        )
    )
    bits = bytearray(num_bytes)
    for page in pages_df.collect():
        for word_index, word in page.words.items():
            bits[8 * word_index : 8 * word_index + 8] = word.to_bytes(
                8, "little", signed=True
            )
    return BloomFilterLevel(level_index, num_hashes, bytes(bits))


def _bit_positions(
    key: Column, level_index: int, num_hashes: int, num_bytes: int
) -> Column:
    """Return a key's bit positions in a level. Levels hash independently, so false positives do not persist."""
    seeds = F.sequence(F.lit(1), F.lit(num_hashes))
    return F.transform(
        seeds,
        lambda seed: F.pmod(
            F.xxhash64(F.lit(level_index), seed, key), 8 * num_bytes
        ).cast("int"),
    )
