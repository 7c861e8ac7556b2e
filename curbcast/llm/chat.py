"""Format conversations as training text with a loss mask, and parse formatted text back into turns.

Rendering is vectorized per batch: NumPy computes the byte offsets of all headers and contents and copies them into a
single preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.buffers import get_string_buffers, lengths_to_offsets
from curbcast.llm.columns import sanitize_utf8

_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_BYTES_PER_COPY = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, content and ``end``.

    Only content from ``loss_roles`` contributes to the training loss.

    Roles and contents are escaped by doubling backslashes and inserting a backslash after the first character of each
    control token, including the ``reserved`` tokens of other templates. This is lossless and prevents turn injection.
    """

    start: str = "<s>"
    separator: str = "<|message|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|startoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and an opener that none has inside"
            )
        if any(
            a != b and a.startswith(b) for a in self.controls for b in self.controls
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for token in self.controls:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one ``(role, content)`` pair per turn."""
        turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in formatted.split(self.end)[:-1]
        )
        return [
            (self.unescape(role), self.unescape(content)) for role, content in turns
        ]


def _scatter(texts: pa.Array, target_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each string to its target offset, in 1 MiB chunks because index arrays are 8x the size of the data."""
    data, offsets = get_string_buffers(texts)
    for start in range(0, len(data), _BYTES_PER_COPY):
        end = min(start + _BYTES_PER_COPY, len(data))
        shifts = np.repeat(
            target_offsets - offsets[:-1], np.diff(offsets.clip(start, end))
        )
        output[np.arange(start, end) + shifts] = data[start:end]


def render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Render each list of turns as text with loss spans. Every turn must have a non-null ``role`` and ``text``."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    start, separator, end = (
        pa.repeat(token, len(turns))
        for token in (template.start, template.separator, template.end)
    )
    segments = [
        start,
        template.escape(turns.field("role")),
        separator,
        template.escape(turns.field("text")),
        end,
    ]
    stride, content_idx = len(segments), 3

    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for idx, segment in enumerate(segments):
        _scatter(segment, byte_offsets[idx:-1:stride], np.frombuffer(buffer, np.uint8))
    texts = pa.LargeStringArray.from_buffers(
        len(conversations), pa.py_buffer(byte_offsets[turn_offsets * stride]), buffer
    )

    loss_mask = pc.is_in(
        turns.field("role"), pa.array(template.loss_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    span_bounds = [
        (char_offsets[idx::stride] - conv_starts)[loss_mask]
        for idx in (content_idx, content_idx + 1)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[turn_offsets].astype(np.int32), spans
    )
    return pa.StructArray.from_arrays(
        [texts.cast(pa.string()), loss_spans], ["text", "loss_spans"]
    )


def _chunk_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into sorted lists of at most ``turns_per_part``.

    Long conversations are partitioned by turn number range to distribute them across tasks.
    """
    keyed_df = turns.select(
        F.struct(
            "conv_id", F.floor(F.col("turn") / turns_per_part).alias("range")
        ).alias("section"),
        F.struct(
            "turn",
            sanitize_utf8("role").alias("role"),
            sanitize_utf8("text").alias("text"),
        ).alias("said"),
    )
    conv_window = Window.partitionBy("section.conv_id")
    part_counts_df = keyed_df.groupBy("section").agg(
        F.ceil(F.count("*") / turns_per_part).alias("parts")
    )
    part_offsets_df = part_counts_df.select(
        "section",
        (
            F.sum("parts").over(conv_window.orderBy("section.range")) - F.col("parts")
        ).alias("parts_before"),
        F.sum("parts").over(conv_window).alias("n_parts"),
    )
    row_index = F.row_number().over(Window.partitionBy("section").orderBy("said")) - 1
    numbered_df = keyed_df.withColumn("within", F.floor(row_index / turns_per_part))
    parts_df = numbered_df.groupBy("section", "within").agg(
        F.sort_array(F.collect_list("said")).alias("turns")
    )
    return parts_df.join(part_offsets_df, "section").select(
        "section.conv_id",
        (F.col("parts_before") + F.col("within")).alias("part"),
        "n_parts",
        "turns",
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into ``text`` and ``loss_spans`` for each conversation.

    Spans are end-exclusive code point offsets into the formatted text. A conversation whose turns exceed
    ``turns_per_part`` is split into ``n_parts`` rows, to be concatenated in order of the zero-based ``part``.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and then text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def render_udf(conversations: pa.Array) -> pa.Array:
        return render_conversations(conversations, template)

    parts_df = _chunk_turns(turns, turns_per_part).withColumn(
        "formatted", render_udf("turns")
    )
    return parts_df.select("conv_id", "part", "n_parts", "formatted.*")
