"""Global row numbering without sorting all rows in a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.sources.scratch import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``position``: sort into range partitions, number rows within each, and add partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    return sorted_df.withColumn(
        "position", F.lit(offsets)[partition_id] + F.col("place") % 2**_ROW_BITS
    ).drop("place")
