"""Split candidate buckets into bounded-size tiles to avoid task skew without truncating large buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.operators.frames import disable_broadcast
from curbcast.sources.scratch import materialize


def assign_tiles(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Replace the bucket in (``bucket``, ``node``) rows with a ``tile`` and a ``side`` of 0 or 1.

    Each bucket is split into chunks of about ``chunk_size`` nodes. Every chunk forms a one-sided tile (side 0), and
    every pair of chunks forms a two-sided tile. Each pair of nodes in a bucket therefore occurs exactly once: within a
    one-sided tile or across a two-sided one. Single-node buckets are dropped. ``entries`` is scanned twice.
    """
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    # Spark splits skewed join partitions only if both sides are shuffled specifically for that join.
    chunk_counts = materialize(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("count") / chunk_size).cast("int").alias("chunks")
        )
    )
    node_chunk = F.pmod(F.hash("node"), F.col("chunks"))
    other_chunk = F.col("other")
    replicated = entries.join(disable_broadcast(chunk_counts), "bucket").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    return replicated.select(
        F.struct(
            "bucket",
            F.least(node_chunk, other_chunk).alias("first"),
            F.greatest(node_chunk, other_chunk).alias("second"),
        ).alias("tile"),
        (node_chunk > other_chunk).cast("int").alias("side"),
        *entries.drop("bucket").columns,
    )
