"""A Bloom filter stored as a broadcast table, so rows with no matching join key can skip a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lossrank.functions.text import aliased_columns

# The filter uses one 64-bit word per key up to this limit. Additional keys only raise the false positive rate.
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter in which each key sets four bits of a single word."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyBloomFilter:
        """Build a filter from the keys in ``df``, which is scanned more than once and should be cheap to read."""
        n_words = min(max(df.count(), 1), MAX_WORDS)
        words_df = df.groupBy(
            *aliased_columns(_word=_word_index_expr(key, n_words))
        ).agg(*aliased_columns(_bits=f"bit_or({_bit_mask_expr(key)})"))
        return cls(words_df, n_words)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is null or definitely absent."""
        has_bits = f"{key} IS NOT NULL AND ({_bit_mask_expr(key)} & ~_bits) = 0"
        might_contain = expr(
            f"{_word_index_expr(key, self.n_words)} = _word AND {has_bits}"
        )
        return df.join(broadcast(self.words), might_contain, "semi"), df.join(
            broadcast(self.words), might_contain, "anti"
        )


def _word_index_expr(key: str, n_words: int) -> str:
    return f"pmod(xxhash64(string({key})), {n_words})"


def _bit_mask_expr(key: str) -> str:
    return f"({' | '.join(f'shiftleft(1L, shiftright(hash(string({key})), {6 * n}) & 63)' for n in range(4))})"
