"""Versioned, file-based tables with atomic commits.

Each write goes to a new versioned directory and is committed only once Spark writes ``_SUCCESS`` there. Files are
never modified or deleted, so readers always see a consistent snapshot. A commit can include a marker (``mark``), the
source offset it reached. The data and marker are committed together, which makes jobs idempotent.
A commit appends rows or overwrites monthly partitions, the latest commits or the whole table. Concurrent writers are
not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcast.session import create_literal_df

CommitMarker = tuple[int, ...]

_REPLACE = "replace"
_ADOPT = "adopt"
_APPEND = "append"
_MONTHS = "months"
_PRUNE = "prune"
_SINCE = "since"
_PARTITION_COLUMN = "period"
# Upsert keys are a zone and a timestamp, so this limit keeps the broadcast to a few tens of megabytes.
_MOST_BROADCAST_KEYS = 500_000


class Commit(NamedTuple):
    """A table commit, stored in a directory named ``v<version>-<kind>-<mark>``."""

    version: int
    kind: str
    mark: CommitMarker
    path: str

    @classmethod
    def at(cls, path: str) -> Commit:
        version, kind, *mark = path.rsplit("/v", 1)[1].split("-")
        return cls(int(version), kind, tuple(map(int, mark)), path)

    @property
    def builds_on(self) -> int:
        """The base version: the latest earlier version whose directories remain active after this commit."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return 0 if self.kind in (_REPLACE, _ADOPT) else self.version - 1


@dataclass(frozen=True)
class Table:
    """A versioned table under ``path``.

    Set ``monthly_by`` to a time column to partition by month, so upserts rewrite only the affected partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    monthly_by: str | None = None
    _listings: list[dict[str, list[str]]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self._finished()), default=0)

    @property
    def marks(self) -> list[CommitMarker]:
        """The markers of all completed commits that have one, oldest first."""
        return [commit.mark for commit in self._finished() if commit.mark]

    @property
    def mark(self) -> CommitMarker:
        """The latest marker in :attr:`marks`, or an empty tuple (which sorts first) if there is none."""
        return next(reversed(self.marks), ())

    @property
    def ends_in_rewrite(self) -> bool:
        return any(commit.kind.startswith(_SINCE) for commit in self._finished()[-1:])

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache directory listings within the block, invalidating them on write. Only for the table's sole writer."""
        self._listings.append({})
        try:
            yield
        finally:
            self._listings.pop()

    def written_folders(self) -> list[str]:
        """Return the directories of all completed commits, including superseded ones."""
        return [commit.path for commit in self._finished()]

    def replaced_since(self, version: int) -> bool:
        """Return whether rows present at ``version`` may have been deleted, which an incremental read would miss."""
        return any(
            commit.kind not in (_APPEND, _MONTHS) and commit.version > version
            for commit in self._finished()
        )

    def folders(self, since: int = 0, until: int | None = None) -> list[str]:
        """Return the directories active as of version ``until`` that were committed after version ``since``."""
        commits = self._finished()
        partitions_by_commit = defaultdict(set)
        for folder in (
            self._glob(f"{self.path}/v[0-9]*-*/{_PARTITION_COLUMN}=*")
            if self.monthly_by
            else ()
        ):
            commit_path, partition = folder.rsplit("/", 1)
            partitions_by_commit[commit_path].add(partition)
        active_paths, overwritten = [], set()
        for commit in reversed(commits):
            if commit.version <= since or until is not None and commit.version > until:
                continue
            until = commit.builds_on
            if self.monthly_by:
                active_paths += [
                    f"{commit.path}/{partition}"
                    for partition in sorted(
                        partitions_by_commit[commit.path] - overwritten, reverse=True
                    )
                ]
                overwritten |= (
                    set()
                    if commit.kind == _APPEND
                    else partitions_by_commit[commit.path]
                )
            else:
                active_paths.append(
                    self.spark.read.text(commit.path).first().value
                    if commit.kind == _ADOPT
                    else commit.path
                )
        return active_paths[::-1]

    def read(self, since: int = 0, until: int | None = None) -> DataFrame:
        """Read a snapshot of the data in :meth:`folders`. Later commits don't affect the returned DataFrame."""
        return self._load(self.folders(since, until))

    def read_months_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions for the months in ``df``, without listing files in other partitions."""
        partitions = {
            f"{_PARTITION_COLUMN}={period}"
            for (period,) in df.select(self._period()).distinct().collect()
        }
        return self._load(
            [
                folder
                for folder in self.folders()
                if folder.rsplit("/", 1)[1] in partitions
            ]
        )

    def version_before(self, filter_fn: Callable[[DataFrame], DataFrame]) -> int:
        """Return the version before the first commit with rows selected by ``filter_fn``. Unpartitioned tables only."""
        df = self.read()
        if not df.inputFiles():
            return self.version
        with_folder_df = df.withColumn(
            "folder", F.element_at(F.split("_metadata.file_path", "/"), -2)
        )
        previous_versions = {
            commit.path.rsplit("/", 1)[1]: commit.version - 1
            for commit in self._finished()
        }
        matched_folders = (
            filter_fn(with_folder_df).select("folder").distinct().collect()
        )
        return min(
            (previous_versions.get(row.folder, 0) for row in matched_folders),
            default=self.version,
        )

    def replace(self, df: DataFrame, mark: CommitMarker = ()) -> None:
        self._write(df, _REPLACE, mark)

    def rewrite(self, since: int, df: DataFrame, mark: CommitMarker = ()) -> None:
        """Replace all data committed after version ``since`` with ``df``."""
        self._write(df, f"{_SINCE}{since}", mark)

    def append(self, df: DataFrame, mark: CommitMarker = ()) -> None:
        self._write(df, _APPEND, mark)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        mark: CommitMarker = (),
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``key_cols`` and delete the keys in ``deletes_df``.

        Both inputs are evaluated more than once, so materialize them if they are expensive to compute.
        """
        period_by_folder = {
            folder: int(folder.rsplit("=", 1)[1]) if self.monthly_by else 0
            for folder in self.folders()
        }
        keys_df = df.select(*key_cols)
        if deletes_df is not None:
            df = df.join(deletes_df.hint("merge"), list(key_cols), "left_anti")
            keys_df = keys_df.unionByName(deletes_df)
        candidate_keys_df = keys_df.filter(
            self._period().isin(list(period_by_folder.values()))
        )
        key_counts = (
            dict(candidate_keys_df.groupBy(self._period()).count().collect())
            if period_by_folder
            else {}
        )
        if key_counts:
            join_hint = (
                "broadcast"
                if sum(key_counts.values()) <= _MOST_BROADCAST_KEYS
                else "merge"
            )
            existing_df = self._load(
                [
                    folder
                    for folder, period in period_by_folder.items()
                    if period in key_counts
                ]
            )
            unchanged_df = existing_df.join(
                candidate_keys_df.hint(join_hint), list(key_cols), "left_anti"
            )
            df = unchanged_df.unionByName(df.select(unchanged_df.columns))
        if self.monthly_by:
            self._write(
                df, _MONTHS if deletes_df is None else _PRUNE, mark, list(key_counts)
            )
        else:
            self._write(df, _REPLACE, mark)

    def adopt(self, path: str) -> None:
        """Initialize the table from external files without copying them. The files must remain unchanged."""
        if self.monthly_by:
            raise ValueError("a monthly table needs its own folders")
        self.spark.range(1, numPartitions=1).select(F.lit(path)).write.text(
            self._next_folder(_ADOPT, ())
        )

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _period(self) -> Column:
        """Return the partition value expression: ``yyyyMM``, or 0 for an unpartitioned table."""
        period = (
            F.year(self.monthly_by) * 100 + F.month(self.monthly_by)
            if self.monthly_by
            else F.lit(0)
        )
        return period.cast("bigint").alias(_PARTITION_COLUMN)

    def _write(
        self, df: DataFrame, kind: str, mark: CommitMarker, months: Sequence[int] = ()
    ) -> None:
        """Commit ``df``. Each of ``months`` gets a partition directory, even if empty, to supersede its old rows."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        if self.monthly_by:
            writer = df.select(*schema.names, self._period()).write.partitionBy(
                _PARTITION_COLUMN
            )
        else:
            writer = df.select(*schema.names).write
        commit_path = self._next_folder(kind, mark)
        for month in months:
            fs, partition_path = self._located(
                f"{commit_path}/{_PARTITION_COLUMN}={month}"
            )
            fs.mkdirs(partition_path)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(commit_path, mode="append" if months else "error")

    def _next_folder(self, kind: str, mark: CommitMarker) -> str:
        """Return the next commit path, skipping versions of incomplete writes so their files never mix with new data."""
        last_version = max(
            (
                Commit.at(folder).version
                for folder in self._glob(f"{self.path}/v[0-9]*-*")
            ),
            default=0,
        )
        for listing_cache in self._listings:
            listing_cache.clear()
        return "-".join([f"{self.path}/v{last_version + 1:06d}", kind, *map(str, mark)])

    def _finished(self) -> list[Commit]:
        success_files = self._glob(f"{self.path}/v[0-9]*-*/_SUCCESS")
        return sorted(
            Commit.at(success_file.removesuffix("/_SUCCESS"))
            for success_file in success_files
        )

    def _located(self, path: str) -> tuple:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _glob(self, pattern: str) -> list[str]:
        listing_cache = self._listings[0] if self._listings else {}
        if pattern not in listing_cache:
            fs, hadoop_path = self._located(pattern)
            listing_cache[pattern] = [
                status.getPath().toString()
                for status in fs.globStatus(hadoop_path) or ()
            ]
        return listing_cache[pattern]
