"""A Bloom filter built from Spark expressions, for pruning non-matching rows before a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize

_KEYS_PER_WORD = 2
# Caps the filter at 8 MB.
_MOST_WORDS = 1 << 20


def bloom_might_contain(keys: DataFrame) -> Column:
    """Return a predicate that is true for every row matching `keys` on the same-named columns.

    The false positive rate is about 1 in 500, and rises beyond two million keys, where the filter
    reaches its maximum size. Each key sets three bits in one word. `keys` is scanned twice.
    """
    num_words = min(_MOST_WORDS, 1 + keys.count() // _KEYS_PER_WORD)
    key_hash = F.xxhash64(*keys.columns)

    def bit_mask(index: int) -> Column:
        position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    word_idx = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words)).cast("int")
    mask = bit_mask(0).bitwiseOR(bit_mask(1)).bitwiseOR(bit_mask(2))
    filter_df = (
        keys.select(word_idx.alias("place"), mask.alias("bits"))
        .union(keys.sparkSession.range(num_words).select("id", F.lit(0)))
        .groupBy("place")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "bits")))["bits"].alias(
                "words"
            )
        )
    )
    return (
        F.get(materialize(filter_df, "bit-filter").scalar(), word_idx).bitwiseAND(mask)
        == mask
    )
