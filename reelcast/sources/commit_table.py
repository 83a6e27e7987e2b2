"""Parquet tables stored as numbered commits, supporting idempotent appends and upserts."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit
from pyspark.sql.types import StructType

from reelcast.errors import MissingInputError
from reelcast.operators.ranking import max_row_per_key
from reelcast.sources.storage import Location

SNAPSHOT_INTERVAL = 32

_DESCRIPTION = "_table.json"


class CommitTable:
    """A table that writes each commit to a new folder, which becomes visible once Spark adds its ``_SUCCESS`` marker.

    Commits are never rewritten or deleted, so a crash always leaves the last commit readable. If ``key`` is set,
    a commit contains only changed rows and reads return the latest row per key. A full snapshot is written every
    ``SNAPSHOT_INTERVAL`` commits, which caps the number of commits merged on read. If ``bucket`` (an integer derived
    from the key) is set, commits are partitioned by it so that reads can prune buckets. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        key: Sequence[str] = (),
        bucket: Column | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.bucket = bucket

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CommitTable":
        """Open an existing table using the schema and key stored in its metadata."""
        folder = Location(spark, path)
        if not (folder / _DESCRIPTION).exists():
            raise MissingInputError(f"nothing has been committed to {folder}")
        metadata = json.loads((folder / _DESCRIPTION).read_bytes())
        return cls(folder, StructType.fromJson(metadata["schema"]), metadata["key"])

    @cached_property
    def _flat_commits(self) -> dict[int, str]:
        """Commit paths by number for a table created in the legacy ``commit-N-attempt`` layout, which is only read."""
        if self.folder.glob(f"commit-{0:010d}/*/_SUCCESS"):
            return {}
        folders = (marker.parent for marker in self.folder.glob("commit-*-*/_SUCCESS"))
        return {int(folder.name.split("-")[1]): folder.path for folder in folders}

    def _paths(self, number: int | None = None) -> list[str]:
        """Return the paths of all completed commits, or only that of commit ``number`` without listing the others."""
        markers = self.folder.glob(
            f"commit-{'*' if number is None else f'{number:010d}'}/*/_SUCCESS"
        )
        nested_commits = {
            int(marker.parent.parent.name.split("-")[1]): marker.parent.path
            for marker in markers
        }
        return [
            path
            for commit_no, path in (self._flat_commits | nested_commits).items()
            if number in (None, commit_no)
        ]

    def _n_commits(self) -> int:
        """Find the first unused commit number using exponential search."""
        upper_bound = 1
        while self._paths(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda number: not self._paths(number),
        )

    def _current_paths(self) -> list[str]:
        if not self.key:
            return self._paths()
        last = max(self._n_commits() - 1, 0)
        return [
            path
            for number in range(last - last % SNAPSHOT_INTERVAL, last + 1)
            for path in self._paths(number)
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema.fields))
            .add("commit_no", "long")
            .add("is_deleted", "boolean")
        )
        if not paths:
            return self.folder.spark.createDataFrame([], schema).limit(0)
        return self.folder.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the table or the given buckets as of the last completed commit. Later commits don't affect the result."""
        paths = commit_paths = self._current_paths()
        if buckets is not None:
            buckets = list(buckets)
            pattern = f"bucket={{{','.join(map(str, buckets))}}}"
            # Flat commits may not be partitioned by bucket, so they are scanned in full and filtered.
            flat_paths = set(commit_paths) & set(self._flat_commits.values())
            nested_commits = (
                Location(self.folder.spark, path)
                for path in commit_paths
                if path not in flat_paths
            )
            paths = [
                *flat_paths,
                *(
                    partition.path
                    for commit in nested_commits
                    for partition in commit.glob(pattern)
                ),
            ]
        df = self._scan(paths)
        if buckets is not None and self._flat_commits:
            if self.bucket is None:
                raise ValueError(
                    f"reading buckets of {self.folder} needs its bucket column"
                )
            df = df.filter(self.bucket.isin(buckets))
        if self.key and len(commit_paths) > 1:
            df = self._newest(df)
        return df.select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return max_row_per_key(rows, self.key, ["commit_no"]).filter(
            ~equal_null("is_deleted", lit(True))
        )

    def commit(self, rows: DataFrame, number: int | None = None) -> None:
        """Append ``rows``, or upsert them if the table has a key. Keys must be unique; ``is_deleted`` marks a delete.

        Commits are numbered from 0, and a streaming query passes its batch ID as ``number``. An already committed
        batch that is replayed after a restart goes to a no-op sink, because Spark must execute it to update its state.
        """
        if number is None:
            number = self._n_commits()
        elif self._paths(number):
            rows.write.format("noop").mode("append").save()
            return
        elif self.key and number and not self._paths(number - 1):
            raise MissingInputError(
                f"{self.folder} lacks commit {number - 1}, which commit {number} builds on"
            )
        is_deleted = (
            col("is_deleted")
            if "is_deleted" in rows.columns
            else lit(False).alias("is_deleted")
        )
        rows = rows.select(
            *self.schema.names,
            lit(number).cast("bigint").alias("commit_no"),
            is_deleted,
        )
        if number == 0:
            metadata = {"schema": self.schema.jsonValue(), "key": self.key}
            (self.folder / _DESCRIPTION).write_bytes(json.dumps(metadata).encode())
        elif self.key and number % SNAPSHOT_INTERVAL == 0:
            rows = self._newest(rows.unionByName(self._scan(self._current_paths())))
        writer = rows.write
        if self.bucket is not None:
            writer = (
                rows.withColumn("bucket", self.bucket)
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.folder}/commit-{number:010d}/{uuid.uuid4().hex}")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Commit only the new or changed ``rows`` and return the updated table."""
        rows = rows.select(*self.schema.names)
        self.commit(rows.subtract(self.read()) if self._paths(0) else rows)
        return self.read()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the contents with ``rows`` by upserting changes and deleting absent keys, and return the table."""
        rows = rows.select(*self.schema.names)
        existing_df = self.read()
        tombstones_df = (
            existing_df.select(self.key)
            .subtract(rows.select(self.key))
            .withColumn("is_deleted", lit(True))
        )
        self.commit(
            rows.subtract(existing_df).unionByName(
                tombstones_df, allowMissingColumns=True
            )
            if self._paths(0)
            else rows
        )
        return self.read()
