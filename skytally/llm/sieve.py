"""A bounded-size Bloom filter in Spark SQL, used to avoid shuffling rows that have no match in a join.

The filter is a table of bitmaps. Each key sets two bits in one bitmap, so testing a row takes one broadcast lookup.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark bitmaps are 4 KB each, so the maximum filter size is 32 MB.
_BITMAP_BITS = 2**15
MAX_BITMAPS = 2**13
_BITS_PER_KEY = 32
# At this many keys, the largest filter has a false positive rate of about 40% and is no longer worth a scan.
MAX_KEYS = MAX_BITMAPS * _BITMAP_BITS // 2


def _bit_positions(key: str) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_BITMAP_BITS)) for seed in range(2)
    ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``lookup_df`` and those whose key definitely is not.

    The key must have the same type on both sides. ``keys``, the number of keys in ``lookup_df``, only sizes the filter.
    """
    num_bitmaps = min(
        MAX_BITMAPS, math.ceil(max(keys, 1) * _BITS_PER_KEY / _BITMAP_BITS)
    )
    bitmap_id = F.pmod(F.xxhash64(key), F.lit(num_bitmaps))
    bits_df = lookup_df.select(
        bitmap_id.alias("number"), F.explode(F.array(*_bit_positions(key))).alias("bit")
    )
    bloom_df = bits_df.groupBy("number").agg(
        F.bitmap_construct_agg("bit").alias("bitmap")
    )
    first_hit, second_hit = (
        _is_bit_set(bloom_df["bitmap"], bit) for bit in _bit_positions(key)
    )
    joined_df = rows.join(
        F.broadcast(bloom_df), bitmap_id == bloom_df["number"], "left"
    )
    return joined_df.filter(first_hit & second_hit).select(rows["*"]), joined_df.filter(
        ~(first_hit & second_hit)
    ).select(rows["*"])
