"""Tests for versioned tables, the scratch directory, CSV files and the landing area."""

import csv
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from curbcast.plans import exports
from curbcast.plans.exports import export_panel
from curbcast.schemas import HOURLY_DEMAND
from curbcast.sources.csv_files import read_headerless_csv
from curbcast.sources.scratch import get_shared_dir
from tests.comparison import assert_same_rows
from tests.samples import HOUR, START, make_df, make_panel, make_seasonal_series


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_supports_version_ranges(spark, warehouse):
    table = warehouse.table("numbers", "id bigint")
    assert (table.version, table.mark, ids(table.read())) == (0, (), [])
    table.append(spark.range(2), (7, 1))
    table.append(spark.range(2, 3))
    snapshot_df = table.read()
    assert (ids(table.read(since=1)), table.mark, table.replaced_since(0)) == (
        [2],
        (7, 1),
        False,
    )
    table.replace(spark.range(9, 10))
    assert (ids(table.read()), ids(table.read(until=1)), ids(snapshot_df)) == (
        [9],
        [0, 1],
        [0, 1, 2],
    )
    assert table.replaced_since(2) and not table.replaced_since(3)


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers", "id bigint")
    table.replace(spark.range(2), (1,))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "lost").isNull()), (2,)
        )
    table.append(spark.range(5, 6), (3,))
    (success_marker,) = Path(table.path).glob("*-append-3/_SUCCESS")
    success_marker.unlink()
    assert (ids(table.read()), table.mark) == ([0, 1], (1,))
    table.append(spark.range(5, 6), (3,))
    assert (ids(table.read()), table.mark) == ([0, 1, 5], (3,))


@pytest.mark.parametrize("most_broadcast_keys", [0, 10])
def test_upsert_rewrites_only_affected_month_partitions(
    spark, warehouse, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(
        "curbcast.sources.tables._MOST_BROADCAST_KEYS", most_broadcast_keys
    )

    def make_demand_df(*rows):
        records = [
            {
                "zone_id": zone,
                "pickup_datetime": datetime(2025, month, 1),
                "trip_count": count,
            }
            for zone, month, count in rows
        ]
        return make_df(spark, "hourly_demand", records)

    table = warehouse.table("cells", HOURLY_DEMAND, "pickup_datetime")
    table.replace(make_demand_df((1, 1, 10), (1, 2, 20), (2, 2, 30)))
    table.upsert(make_demand_df((1, 2, 21), (1, 3, 40)), ["zone_id", "pickup_datetime"])
    assert_same_rows(
        table.read(), make_demand_df((1, 1, 10), (1, 2, 21), (2, 2, 30), (1, 3, 40))
    )
    assert [partition_dir[-6:] for partition_dir in table.folders(since=1)] == [
        "202502",
        "202503",
    ]


def test_upsert_into_unpartitioned_table_merges_all_prior_appends(spark, warehouse):
    table = warehouse.table("numbers", "id bigint")
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    table.upsert(spark.range(1, 7, 2), ["id"])
    assert ids(table.read()) == [0, 1, 2, 3, 5]


def test_registered_external_files_are_read_in_place(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "elsewhere"))
    table = warehouse.table("numbers", "id bigint")
    table.adopt(str(tmp_path / "elsewhere"))
    assert not list(Path(table.path).rglob("*.parquet"))
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 2, 3]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"\n'


def test_export_writes_single_file_unless_size_limit_is_exceeded(spark, tmp_path):
    panel = make_panel(spark, {1: [3, 0, 5], 22: make_seasonal_series(400, 1, 0)})
    export_panel(panel, str(tmp_path))
    (file,) = tmp_path.iterdir()
    lines = file.read_text().splitlines()
    assert (
        len(lines) == 800
        and "1,2025-02-26 05:00:00,3" in lines
        and "1,2025-03-09 02:00:00,0" in lines
    )
    assert_same_rows(read_headerless_csv(spark, str(file), HOURLY_DEMAND), panel.rows())

    size = file.stat().st_size
    for file_bytes, expected_file_count in ((size, 1), (size - 1, 2)):
        assert_same_rows(export_panel(panel, str(tmp_path), file_bytes), panel.rows())
        assert len(list(tmp_path.iterdir())) == expected_file_count


def test_export_passes_one_row_per_block_to_writer_and_timestamps_each_count(
    spark, tmp_path, monkeypatch
):
    writer_row_counts = []
    original_write = exports.write_csv_lines
    monkeypatch.setattr(
        exports,
        "write_csv_lines",
        lambda df, path: writer_row_counts.append(df.count())
        or original_write(df, path),
    )
    series = {-1: [0] * 399 + [2**62], 22: make_seasonal_series(400, 1, 0)}
    export_panel(replace(make_panel(spark, series), block_hours=133), str(tmp_path))
    expected_lines = [
        f"{zone},{START + hour_offset * HOUR},{count}"
        for zone in series
        for hour_offset, count in enumerate(series[zone])
    ]
    assert sorted((tmp_path / "export-00000.csv").read_text().splitlines()) == sorted(
        expected_lines
    )
    assert writer_row_counts == [8]


def test_export_overwrites_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    export_panel(make_panel(spark, {1: [1] * 200}), str(export_dir), file_bytes=2_000)
    (export_dir / "_readme").write_text("someone else's file")
    export_panel(make_panel(spark, {2: [7]}), str(export_dir))
    rows = [
        row
        for file in export_dir.glob("*.csv")
        for row in csv.reader(file.read_text().splitlines())
    ]
    assert rows == [["2", "2025-02-26 05:00:00", "7"]]
    assert read_headerless_csv(spark, str(export_dir), HOURLY_DEMAND).count() == 1
    assert (export_dir / "_readme").exists() and list(tmp_path.iterdir()) == [
        export_dir
    ]


# These malformed records are synthetic test data.
@pytest.mark.parametrize(
    "line", ["1,soon,3", "1,2025-01-01 00:00:00", "1,2025-01-01 00:00:00,3,4"]
)
def test_csv_read_raises_on_malformed_record(spark, tmp_path, line):
    spark.range(1).select(F.lit(line)).write.text(str(tmp_path / "export"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_headerless_csv(spark, str(tmp_path / "export"), HOURLY_DEMAND).collect()
