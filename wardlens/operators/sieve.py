"""Bloom filtering to separate out rows that cannot match a join before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr


def split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, key: str, max_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``lookup_keys`` on ``key``.

    Uses a broadcast blocked Bloom filter in which each lookup key sets three bits in one of ``max_words``
    64-bit words. There are no false negatives, and the default size gives about 1% false positives at
    five million keys. More keys raise the false positive rate, but the broadcast never exceeds ``max_words``.
    """
    hash_sql = f"xxhash64(try_cast({key} AS {dict(df.dtypes)[key]}))"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {max_words})")
    key_bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = broadcast(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(key_bits).alias("_bits")
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_bits) == key_bits
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
