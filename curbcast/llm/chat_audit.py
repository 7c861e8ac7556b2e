"""Compute conversation digests from the formatted output alone, to verify that no content was lost or added."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.llm.chat import ChatTemplate

_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
_ROWS_PER_BATCH = 1_024


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        text = part["text"]
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return sizes and SHA-256 digests of each conversation's unescaped turns and loss span text.

    Only multi-part conversations are shuffled. Hashing is sequential, so a conversation's parts stream through one task.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            {"conv_id": key, **_digest_conversation(group, template)}
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    single_part_df = formatted_df.where(F.col("n_parts") == 1)
    multi_part_df = (
        formatted_df.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.mapInArrow(digest_partition, schema).union(
        multi_part_df.mapInArrow(digest_partition, schema)
    )
