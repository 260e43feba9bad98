"""Detection of rare duplicates among wide rows without a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, which bounds the broadcast size.
BITMAP_WORDS = 1 << 22


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those with a guaranteed unique key and duplicate candidates.

    A key-only scan records duplicate keys in a hash bitmap. A hash collision can make a unique row
    a candidate; these false positives cost time but do not affect correctness.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).alias("_word")
    bit_mask = F.expr(f"1L << int(xxhash64(`{key}`) & 63)")
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    bitmap = duplicate_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_candidate = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    unique_df = joined_df.filter(~is_candidate)
    candidates_df = joined_df.filter(is_candidate)
    return unique_df.select(*df.columns), candidates_df.select(*df.columns)
