"""Column expressions for documents, all evaluated in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply :func:`null_to_empty` and replace malformed UTF-8 with U+FFFD.

    Spark tolerates malformed UTF-8, but Python can't decode it.
    """
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def in_fold(doc_id: Column | str, fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``folds`` equals ``fold``. Null ids belong to no fold."""
    id_str = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (F.crc32(id_str.cast("binary")) % folds).eqNullSafe(fold)


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(null_to_empty(text)).alias("text_hash")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))
