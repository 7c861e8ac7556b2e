"""A left join optimized for wide rows with a low match rate, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.functions.bitsets import bitmask_agg, word_index
from curbcast.operators.frames import disable_broadcast
from curbcast.sources.scratch import materialize


def sparse_left_join(
    left: DataFrame, right: DataFrame, join_key: str, num_bits: int = 1 << 26
) -> DataFrame:
    """Left join on ``join_key``, which must have the same type on both sides. ``left`` is scanned twice.

    The right-side keys are hashed into a bitmap of ``num_bits`` bits, which bounds the broadcast size regardless of
    key count. Only left rows whose bit is set are shuffled. False positives add to the shuffle but never change the
    result.
    """
    right = materialize(right)
    bit_index = F.pmod(F.xxhash64(join_key), num_bits)
    bitmap = right.groupBy(word_index(bit_index).alias("slot_word")).agg(
        bitmask_agg(bit_index).alias("slot_bits")
    )
    probed = left.join(
        F.broadcast(bitmap), word_index(bit_index) == F.col("slot_word"), "left"
    )
    might_match = F.getbit("slot_bits", (bit_index % 64).cast("int")).eqNullSafe(1)

    value_schema = right.drop(join_key).schema
    joined = (
        probed.filter(might_match)
        .join(disable_broadcast(right), join_key, "left")
        .select(*left.columns, *value_schema.names)
    )
    unmatched = probed.filter(~might_match).select(
        *left.columns, *(F.lit(None).cast(field.dataType) for field in value_schema)
    )
    return joined.union(unmatched)
