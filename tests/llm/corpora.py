"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.session import create_literal_df

Document = tuple[int | None, str | None]

# The operators' intermediate and output column names, plus a name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "score",
    "position",
    "count",
    "document",
    "matches",
    "keep",
    "training",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sé vo ña bri del ost ü".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def split_on_non_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 20 + [". ", ". ", ", ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-7, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r"),
    (9003, "One"),
    (
        9004,
        "İstanbul ÉCOLE K no break é 😀 nul\x00led\x1cthere ΟΔΟΣ <|endoftext|> it's 12",
    ),
    (9005, generate_text(9005, 30)),
    (9005, generate_text(9005, 30)),
    (9005, generate_text(9006, 30)),
    (None, generate_text(9007, 30)),
    (None, None),
    (2**62, generate_text(9008, 70_000)),
    (9009, "x" * 20_000),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame with extra conflicting columns that must not affect results."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    df = create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(num_partitions)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_names
        ),
    )


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string", num_partitions)


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    node_components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if node_components[left] is not node_components[right]:
            merged = node_components[left] | node_components[right]
            for node in merged:
                node_components[node] = merged
    return node_components


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
