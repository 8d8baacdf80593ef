"""Map-side filtering by key, so that only candidate rows need to be shuffled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hubsync.operators.grouping import aggregate_by
from hubsync.session import stage

# Caps the broadcast at about 20 MB. The false positive rate is 7% at ten million keys.
SIEVE_BITS = 2**27


def _hash_to_bit_position(key_hash: str) -> tuple[str, str, str]:
    """Return SQL expressions for a hash's block index, word index in that block and bit mask."""
    bit_index = f"pmod({key_hash}, {SIEVE_BITS})"
    return (
        f"{bit_index} DIV 4096",
        f"tinyint({bit_index} DIV 64 % 64)",
        f"shiftleft(1L, int({bit_index} % 64))",
    )


@dataclass(frozen=True)
class BloomFilter:
    """A bitmap of key hashes that is small enough to broadcast for any number of keys.

    There are no false negatives, but the false positive rate grows with the number of keys, so an
    exact join or aggregation must follow. Rows sharing a key, including null, get the same result.
    """

    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter from all keys in ``df``."""
        return cls._of_hashes(df.selectExpr(f"xxhash64({key}) AS _hash"))

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter of duplicate keys, counted by hash and staged to avoid recomputation."""
        counts = aggregate_by(df, [f"xxhash64({key}) AS _hash"], "count(*) AS _rows")
        return cls(stage(cls._of_hashes(counts.filter("_rows > 1")).blocks, "sieve"))

    @classmethod
    def _of_hashes(cls, hashes: DataFrame) -> BloomFilter:
        block, word, mask = _hash_to_bit_position("_hash")
        words = aggregate_by(
            hashes,
            [f"{block} AS _block", f"{word} AS _word"],
            f"bit_or({mask}) AS _bits",
        )
        word_map_expr = "map_from_entries(collect_list(struct(_word, _bits))) AS _words"
        return cls(aggregate_by(words, ["_block"], word_map_expr))

    def caught(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key may be in the filter. The key type must match the filter's."""
        return self._join(df, key, "left_semi")

    def missed(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is definitely not in the filter (the complement of ``caught``)."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        block, word, mask = _hash_to_bit_position(f"xxhash64({key})")
        is_set = f"{block} = _block AND (try_element_at(_words, {word}) & {mask}) <> 0"
        return df.join(broadcast(self.blocks), expr(is_set), how)
