"""CSV I/O for dimension files with a header and for headerless exports."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Spark reads nullValue (by default the empty string) as null even when quoted. Use a noncharacter absent from real text.
_UNUSED_NULL_MARKER = chr(0xFFFF)

_EXPORT_OPTIONS = {
    "header": "false",
    "compression": "none",
    "mode": "FAILFAST",
    # With column pruning, a malformed field goes undetected unless the query selects it.
    "columnPruning": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_dimension_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV with a header and RFC 4180 quoting. An empty field is null; ``""`` is an empty string."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        nullValue=_UNUSED_NULL_MARKER,
    )


def read_headerless_csv(
    spark: SparkSession, path: str, schema: str, time_format: str = _TIMESTAMP_FORMAT
) -> DataFrame:
    """Read a headerless CSV export with the given ``schema``, failing on malformed records."""
    return spark.read.options(**_EXPORT_OPTIONS, timestampNTZFormat=time_format).csv(
        path, schema
    )


def write_headerless_csv(
    df: DataFrame, path: str, time_format: str = _TIMESTAMP_FORMAT
) -> None:
    """Overwrite the export at ``path`` with ``df``, writing one ``export-<number>.csv`` file per partition."""
    _replace_export(
        df.sparkSession,
        path,
        df.write.options(**_EXPORT_OPTIONS, timestampNTZFormat=time_format).csv,
    )


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Like :func:`write_headerless_csv`, but each row is a string of preformatted lines with no trailing newline."""
    _replace_export(
        lines.sparkSession, path, lines.write.option("compression", "none").text
    )


def _replace_export(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write to a staging directory with ``write_fn``, then publish its files as the export at ``path``.

    Files are staged in a sibling directory, and each one atomically replaces its previous version. Leftover files
    from an earlier, larger export are truncated. Other files in the output directory are left untouched.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs = hadoop.Path(path).getFileSystem(hadoop_conf)
    output_dir = fs.makeQualified(hadoop.Path(path))
    staging_dir = output_dir.suffix(f".staging-{uuid.uuid4().hex}")
    write_fn(staging_dir.toString())

    def list_staged_files(pattern: str) -> list:
        return [
            status.getPath()
            for status in fs.globStatus(hadoop.Path(staging_dir, pattern))
        ]

    def get_export_path(index: int):
        return hadoop.Path(output_dir, f"export-{index:05d}.csv")

    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(output_dir.toUri(), hadoop_conf)
    part_files = list_staged_files("part-*")
    fs.mkdirs(output_dir)
    for index, part_file in enumerate(part_files):
        # The local file system writes a checksum file per part, which other tools could mistake for export data.
        fs.delete(hadoop.Path(staging_dir, f".{part_file.getName()}.crc"), False)
        file_context.rename(part_file, get_export_path(index), rename_options)
    stale_index = len(part_files)
    while fs.exists(get_export_path(stale_index)):
        fs.create(get_export_path(stale_index), True).close()
        stale_index += 1
    fs.delete(staging_dir, True)
