"""Versioned Parquet tables that stay readable during writes.

Each write goes to a new versioned folder and is committed only once Spark marks it complete, so
an interrupted write is invisible to readers and can be retried. Streaming jobs version their
writes by micro-batch ID and read the table as it was before that version, which makes replaying
a micro-batch idempotent.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from riskqueue.operators.latest import get_latest_records
from riskqueue.operators.sizing import create_local_df
from riskqueue.sources import folders

# Once this many merges are pending on an upsert table, they are compacted into one digest commit.
# The snapshot itself is rewritten only when they hold at least COMPACTION_RATIO of all stored rows.
MAX_PENDING_MERGES = 16
COMPACTION_RATIO = 0.25

BUCKET_COLUMN = "_bucket"
N_BUCKETS = 4096

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(snapshot|digest|changes)-\w+")


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class VersionedTable:
    """A single-writer table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored_schema = self.schema
        self._own_writes: list[_Commit] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just `before` the given version."""
        return self._scan(self._writes(before))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows`. If several commits share a version, only one is visible."""
        self._write(rows, self._number(version), "changes")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`.

        The previous state is retained for in-flight readers. Older commits are deleted if this
        instance wrote them, and otherwise left to the folder's retention policy.
        """
        version = self._number(version)
        previous_commits = self._writes(before=version)
        self._write(rows, version, "snapshot")
        while (
            previous_commits
            and self._own_writes[0].version < previous_commits[0].version
        ):
            folders.delete_temp_folder(self.spark, self._own_writes.pop(0).path)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max((commit.version + 1 for commit in self._writes()), default=0)

    def _number(self, version: int | None) -> int:
        return self.next_version() if version is None else version

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        path = f"{self.path}/{version:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        self._as_stored(rows).write.parquet(path)
        self._own_writes.append(_Commit(version, kind, path))

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names)

    def _writes(self, before: int | None = None) -> list[_Commit]:
        """List the latest complete snapshot and the active commits after it, oldest first."""
        commits: list[_Commit] = []
        for name in reversed(folders.list_folder(self.spark, self.path)):
            match = _COMMIT_FOLDER_PATTERN.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            commit = _Commit(int(match[1]), match[2], f"{self.path}/{name}")
            is_compacted = (
                commits and commits[-1].kind == "digest" and commit.kind != "snapshot"
            )
            if not is_compacted and folders.is_write_complete(self.spark, commit.path):
                commits.append(commit)
                before = commit.version
                if commit.kind == "snapshot":
                    break
        return commits[::-1]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *(commit.path for commit in commits)
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table that keeps the latest row per key, ordered by the `recency` columns.

    A merge writes only the incoming rows, so its cost scales with the batch, not the table.
    Because the latest row always wins, duplicate and stale rows have no effect.

    Files are sorted by bucket: a hash of the SQL expression `bucket_by` (default: the first key).
    Reads that filter on a few buckets can then use Parquet statistics to skip the other pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        recency: Sequence[str],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.recency = list(recency)
        self._bucket_by = bucket_by or self.keys[0]
        self._stored_schema = StructType(
            [*self.schema, *StructType.fromDDL(f"{BUCKET_COLUMN} int")]
        )

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket ID."""
        return expr(f"int(pmod(xxhash64({self._bucket_by}), {N_BUCKETS}))")

    def read(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Read one row per key, optionally `before` a version; `where` filters `BUCKET_COLUMN`."""
        commits = self._writes(before)
        snapshot_df = self._rows(
            [commit for commit in commits if commit.kind == "snapshot"], where
        )
        pending = [commit for commit in commits if commit.kind != "snapshot"]
        return (
            self._overlay(snapshot_df, self._rows(pending, where))
            if pending
            else snapshot_df
        )

    def lookup(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in `lookup_df`, scanning only the matching buckets."""
        stored_df = self._rows(
            self._writes(before), _bucket_predicate(lookup_df.select(self.bucket()))
        )
        keys_df = lookup_df.select(*self.keys).distinct()
        return self._latest(stored_df.join(keys_df, self.keys, "left_semi"))

    def changed_since(self, version: int) -> str:
        """Return a predicate covering all buckets that may have changed in `version` or later."""
        recent_commits = [
            commit for commit in self._writes() if commit.version >= version
        ]
        return _bucket_predicate(self._scan(recent_commits).select(BUCKET_COLUMN))

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert `rows`, inserting new keys and replacing older rows for existing keys."""
        version = self._number(version)
        rows = rows.select(*self.schema.names)
        commits = self._writes(before=version)
        if len(commits) <= MAX_PENDING_MERGES:
            self.append(self._latest(rows), version)
            return
        pending_df = self._rows(
            [commit for commit in commits if commit.kind != "snapshot"]
        )
        if pending_df.count() < COMPACTION_RATIO * self._scan(commits).count():
            self._write(self._latest(pending_df.unionByName(rows)), version, "digest")
        else:
            self.replace(
                self._overlay(self.read(before=version), self._latest(rows)), version
            )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.select(
            *self.schema.names, self.bucket().alias(BUCKET_COLUMN)
        )
        return bucketed_df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
            BUCKET_COLUMN
        )

    def _rows(self, commits: Sequence[_Commit], where: str = "true") -> DataFrame:
        return self._scan(commits).filter(where).drop(BUCKET_COLUMN)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self.keys, self.recency)

    def _overlay(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply `changes_df` to `stored_df`, deduplicating only the changed keys."""
        changed_keys_df = changes_df.select(*self.keys)
        unchanged_df = stored_df.join(changed_keys_df, self.keys, "left_anti")
        candidates_df = stored_df.join(
            changed_keys_df, self.keys, "left_semi"
        ).unionByName(changes_df)
        return unchanged_df.unionByName(self._latest(candidates_df)).select(
            *self.schema.names
        )


class RunningTotalsTable(VersionedTable):
    """A table that keeps a running sum of every non-key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add `increments_df` to the totals as they were before `version`."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        combined_df = self.read(before=version).unionByName(increments_df)
        self.replace(combined_df.groupBy(*self.keys).agg(*sums), version)


def _bucket_predicate(buckets_df: DataFrame) -> str:
    """Build a SQL predicate for these buckets, or "true" if there are too many to skip pages."""
    bucket_ids = [str(bucket_id) for (bucket_id,) in buckets_df.distinct().collect()]
    if len(bucket_ids) > N_BUCKETS // 2:
        return "true"
    return f"{BUCKET_COLUMN} IN ({', '.join(bucket_ids)})" if bucket_ids else "false"
