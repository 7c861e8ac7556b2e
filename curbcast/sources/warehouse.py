"""Warehouse table layout: a single root directory with one namespace per layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast import schemas
from curbcast.sources.scratch import new_scratch_path
from curbcast.sources.tables import Table


class Warehouse:
    """The tables of the ``raw``, ``curated``, ``analytics`` and ``feature_store`` layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        self.raw_trips = self.table("raw/trips", schemas.RAW_TRIPS)
        self.loaded_files = self.table("raw/loaded_files", schemas.LOADED_FILES)
        self.zones = self.table("raw/zones", schemas.ZONE_LOOKUP)

        self.flat_trips = self.table("curated/flat_trips", schemas.FLAT_TRIPS)
        self.clean_trips = self.table("curated/clean_trips", schemas.CLEAN_TRIPS)
        self.delivered_trips = self.table(
            "curated/delivered_trips", schemas.CLEAN_TRIPS, "load_timestamp"
        )
        self.rejected_trips = self.table(
            "curated/rejected_trips", schemas.REJECTED_TRIPS
        )
        self.holidays = self.table("curated/holidays", schemas.HOLIDAYS)
        self.rejected_holidays = self.table(
            "curated/rejected_holidays", schemas.HOLIDAY_CALENDAR
        )

        self.hourly_fact = self.table(
            "analytics/hourly_fact", schemas.HOURLY_FACT, "pickup_datetime"
        )
        self.live_counts = self.table(
            "analytics/live_counts", schemas.HOURLY_COUNTS, "pickup_datetime"
        )
        self.revenue_fact = self.table("analytics/revenue_fact", schemas.REVENUE_FACT)
        self.forecast_actuals = self.table(
            "analytics/forecast_actuals", schemas.HOURLY_DEMAND, "pickup_datetime"
        )
        self.forecast_monitor = self.table(
            "analytics/forecast_monitor", schemas.FORECAST_MONITOR, "forecast_date"
        )

        self.features = self.table(
            "feature_store/hourly_features", schemas.HOURLY_FEATURES, "pickup_datetime"
        )
        self.zone_state = self.table("feature_store/zone_state", schemas.ZONE_STATE)
        self.forecast = self.table("feature_store/forecast", schemas.FORECAST)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str, monthly_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema, monthly_by)

    def names_under(self, namespace: str) -> list[str]:
        """Return the sorted names of the tables directly under a namespace that have a committed write."""
        return sorted(
            {
                folder.split("/")[-2]
                for folder in self.table(f"{namespace}/*", "").written_folders()
            }
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view ``<layer>_<table>``, such as ``curated_holidays``."""
        for table in vars(self).values():
            if isinstance(table, Table):
                table.read().createOrReplaceTempView(
                    table.path.removeprefix(f"{self.root}/").replace("/", "_")
                )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``reports/<name>`` and read it back, so downstream steps avoid recomputing it."""
        report = Table(self.spark, self.path(f"reports/{name}"), df.schema)
        report.replace(df)
        return report.read()
