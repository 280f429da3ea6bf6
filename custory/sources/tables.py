"""Result and state tables on plain Parquet.

Parquet has no atomic overwrite or merge, so every write goes to a new subdirectory, a *commit*, which gets its final
name and becomes visible only once it is complete. Nothing is ever overwritten or deleted, so an interrupted write
leaves the table unchanged. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custory.functions.picks import position
from custory.plans.pruning import SMALL_PAGE_OPTIONS, prune_by_keys
from custory.plans.skew import lookup
from custory.session import COMPACT_AFTER
from custory.sources import files

_COMMIT_NAME_PATTERN = r"(\d{10})_(\d{10})_([^_]+)_[0-9a-f]{8}"
_SUCCESS_MARKER = "_SUCCESS"
_UNFINISHED_PREFIX = "_unfinished-"


class Commit(NamedTuple):
    """A subdirectory containing the writes for table versions `first` through `last`."""

    last: int
    first: int
    label: str
    path: str


def _format_commit_label(action: str, batch: str | None) -> str:
    if batch is not None and not re.fullmatch(r"[0-9A-Za-z-]+", batch):
        raise ValueError(
            f"A batch name may hold only letters, digits and hyphens: {batch!r}"
        )
    return action if batch is None else f"{action}-{batch}"


class Table:
    """A table that supports full overwrites and appends. Reading it before the first write requires a `schema`."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        return bool(self._live())

    def read(self) -> DataFrame:
        return self._load(self._live())

    def version(self) -> int:
        """Return the current table version, which is the number of writes so far."""
        return max((commit.last for commit in self._live()), default=0)

    def written_after(self, version: int) -> DataFrame:
        """Return the rows written after `version`, plus any earlier rows compacted into the same commits."""
        return self._load([commit for commit in self._live() if commit.last > version])

    def follow(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the table's current rows and all later appends.

        If append commits have been compacted and expired, the compacted commit is read instead. A streaming reader
        that restarts after that receives their rows again.
        """
        active = self._live()
        appended = {
            commit.last for commit in self._listed() if commit.label.startswith("add")
        }
        last_overwrite = max(
            (
                commit.last
                for commit in self._listed()
                if commit.label.startswith("full")
            ),
            default=0,
        )
        if min(appended, default=last_overwrite) < last_overwrite or (
            active and self._withdraws_rows()
        ):
            raise ValueError(
                f"Rows of {self.path} can be withdrawn, so it cannot feed a stream; read it in batch"
            )
        fallbacks = (
            commit
            for commit in active
            if not appended.issuperset(range(commit.first, commit.last + 1))
        )
        patterns = ",".join(
            ["[0-9]*_add*", *(commit.path.rpartition("/")[2] for commit in fallbacks)]
        )
        return _read_file_stream(
            self.spark, f"{self.path}/{{{patterns}}}", self.schema, files_per_batch
        )

    def publish(
        self, df: DataFrame, batch: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. Idempotent per `batch`, like `append`."""
        self.schema = self.schema or df.schema
        commit = self._commit_of(batch) or self._write(
            df, self.version() + 1, 1, _format_commit_label("full", batch), partition_by
        )
        return self._load([commit])

    def export(self, write_fn: Callable[[str], None]) -> None:
        """Publish an artifact, such as a CSV report or a model, by calling `write_fn` with a new commit directory."""
        commit = self._new_commit(self.version() + 1, 1, "full")
        write_fn(commit.path)
        files.touch(self.spark, f"{commit.path}/{_SUCCESS_MARKER}")

    def exported(self) -> str:
        """Return the directory of the latest `export`."""
        active = self._live()
        if not active:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return active[0].path

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append `df` and return the stored rows.

        If the table already has a commit for `batch`, nothing is written and that commit's rows are returned. A
        replayed micro-batch therefore resumes from its first missing write, with the same inputs as before.
        """
        commit = self._commit_of(batch)
        if commit is None:
            version = self.version()
            self._compact(version)
            commit = self._write(
                df, version + 1, version + 1, _format_commit_label("add", batch)
            )
        return self._load([commit])

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch: str | None, scan_filter: Column
    ) -> DataFrame:
        """Deduplicate `df` on `keys` and append the new rows. Only stored rows matching `scan_filter` are checked."""
        return self.append(self.unseen(df, keys, scan_filter), batch)

    def unseen(
        self, df: DataFrame, keys: Sequence[str], scan_filter: Column
    ) -> DataFrame:
        """Deduplicate `df` on `keys` and anti-join it against the stored rows matching `scan_filter`."""
        return df.dropDuplicates(list(keys)).join(
            self.read().where(scan_filter), list(keys), "left_anti"
        )

    def obsolete(self) -> list[str]:
        """List directories that `read` no longer needs. They can be expired once no job replays or streams them."""
        active, version = self._live(), self.version()
        all_commits = self._listed() + self._listed(_UNFINISHED_PREFIX)
        return [
            commit.path
            for commit in all_commits
            if commit not in active and commit.last <= version
        ]

    def _listed(self, prefix: str = "") -> list[Commit]:
        matches = filter(
            None,
            map(
                re.compile(prefix + _COMMIT_NAME_PATTERN).fullmatch,
                files.list_dir(self.spark, self.path),
            ),
        )
        return [
            Commit(int(match[1]), int(match[2]), match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_complete(self, commit: Commit) -> bool:
        return files.exists(self.spark, f"{commit.path}/{_SUCCESS_MARKER}")

    def _commit_of(self, batch: str | None) -> Commit | None:
        if batch is None:
            return None
        labels = _format_commit_label("add", batch), _format_commit_label("full", batch)
        return next(
            (c for c in self._listed() if c.label in labels and self._is_complete(c)),
            None,
        )

    def _live(self) -> list[Commit]:
        """Return the minimal set of complete commits that covers all versions, newest first."""
        active: list[Commit] = []
        for commit in sorted(
            self._listed(), key=lambda commit: (-commit.last, commit.first)
        ):
            if (not active or commit.last < active[-1].first) and self._is_complete(
                commit
            ):
                active.append(commit)
        return active

    def _withdraws_rows(self) -> bool:
        return "_deleted" in Table(self.spark, self.path).read().columns

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits and self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if not commits:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        paths = [commit.path for commit in commits]
        if self.schema is None:
            return self.spark.read.parquet(*paths)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _new_commit(self, last: int, first: int, label: str) -> Commit:
        return Commit(
            last,
            first,
            label,
            f"{self.path}/{last:010d}_{first:010d}_{label}_{uuid.uuid4().hex[:8]}",
        )

    def _write(
        self,
        df: DataFrame,
        last: int,
        first: int,
        label: str,
        partition_by: str | None = None,
    ) -> Commit:
        commit = self._new_commit(last, first, label)
        conformed = df.to(self.schema) if self.schema else df
        temp_path = f"{self.path}/{_UNFINISHED_PREFIX}{commit.path.rpartition('/')[2]}"
        writer = self._writer(conformed).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(temp_path, partitionBy=partition_by)
        files.rename(self.spark, temp_path, commit.path)
        return commit

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _compact(self, version: int) -> None:
        """Run tiered compaction to limit the directory count: merge every n commits, then every n of those, etc."""
        fan_in, span = COMPACT_AFTER.of(self.spark), 1
        while fan_in > 1 and version and version % (span * fan_in) == 0:
            span *= fan_in
        to_compact = (
            [commit for commit in self._live() if commit.first > version - span]
            if span > 1
            else []
        )
        if len(to_compact) > 1:
            self._write(
                self._folded(to_compact), version, to_compact[-1].first, "folded"
            )

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        return self._load(commits)


class KeyedTable(Table):
    """A table with one row per non-null key. Each commit contains only changed rows, so it is also a changelog.

    A key's current version is the latest by `newest_by`, which defaults to commit order.
    Files are sorted by key, so a lookup of a few values of the first key column can skip the remaining data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = ("_commit",),
    ):
        super().__init__(spark, path, f"{schema}, _commit bigint, _deleted boolean")
        self.keys, self.newest_by = list(keys), newest_by
        self.columns = self.schema.names[:-2]
        # Parquet preserves column metadata, which lets `read_table` open the table from its path alone.
        self.schema["_commit"].metadata = {
            "keys": self.keys,
            "newest_by": list(newest_by),
        }

    def versions(self, among: DataFrame | None = None) -> DataFrame:
        """Return all stored row versions with `_commit` and `_deleted`, optionally limited to the keys in `among`."""
        return super().read() if among is None else self._among(super().read(), among)

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by `where` and limited to the keys in `among`.

        `where` is applied before deduplication: once it matches a row version, it must match all later versions
        except tombstones.
        """
        commits = self._live()
        versions = self._load(commits)
        if where is not None:
            versions = versions.where(where | F.col("_deleted"))
        if among is not None and commits:
            versions = self._among(versions, among)
        latest = self._latest(versions) if len(commits) > 1 else versions
        return latest.where(~F.col("_deleted")).select(*self.columns)

    def upsert(
        self, df: DataFrame, batch: str | None = None, delete_when: Column | None = None
    ) -> DataFrame:
        """Insert or update one row per key, or delete it if `delete_when` is true. Return the changes."""
        overrides = {"_commit": F.lit(self.version() + 1), "_deleted": F.lit(False)}
        if delete_when is not None:
            # Tombstones retain only the key and ordering columns needed to identify the row.
            value_cols = [
                name
                for name in self.columns
                if name not in (*self.keys, *self.newest_by)
            ]
            overrides |= {
                "_deleted": delete_when,
                **{name: F.when(~delete_when, F.col(name)) for name in value_cols},
            }
        return self.append(df.withColumns(overrides), batch)

    def upsert_best(
        self,
        df: DataFrame,
        order: Sequence[str],
        batch: str | None = None,
        earliest: bool = False,
    ) -> DataFrame:
        """Keep each key's latest (or earliest) row by `order` across stored and incoming rows. Return the changes."""
        agg_fn = F.min_by if earliest else F.max_by
        candidates = df.groupBy(*self.keys).agg(
            agg_fn(F.struct(*self.columns), position(order)).alias("row")
        )
        candidate_position = position([f"row.{column}" for column in order])
        if self.exists():
            versions = self.versions(among=df.select(*self.keys))
            stored = versions.groupBy(*self.keys).agg(
                (F.min if earliest else F.max)(position(order)).alias("held")
            )
            supersedes = (
                candidate_position < F.col("held")
                if earliest
                else candidate_position > F.col("held")
            )
            candidates = candidates.join(stored, self.keys, "left").where(
                F.col("held").isNull() | supersedes
            )
        return self.upsert(candidates.select("row.*"), batch)

    def replace(
        self, old_rows: DataFrame, new_rows: DataFrame, batch: str | None = None
    ) -> DataFrame:
        """Replace the stored `old_rows` with `new_rows`, writing only the difference. Return the changes."""
        before = old_rows.select(*self.keys, F.struct(*self.columns).alias("before"))
        after = new_rows.select(*self.keys, F.struct(*self.columns).alias("after"))
        diff = before.join(after, self.keys, "full").where(
            ~F.col("before").eqNullSafe(F.col("after"))
        )
        changes = diff.select(
            F.coalesce("after", "before").alias("row"),
            F.col("after").isNull().alias("gone"),
        )
        return self.upsert(
            changes.select("row.*", "gone"), batch, delete_when=F.col("gone")
        )

    def rewrite(self) -> None:
        """Rewrite the current rows as a single commit, making all commits with superseded or deleted rows obsolete."""
        self.publish(self._latest(self.versions()).where(~F.col("_deleted")))

    def _among(self, versions: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup(
            prune_by_keys(versions, keys, keys.columns[0]),
            keys.distinct(),
            keys.columns,
            "left_semi",
        )

    def _withdraws_rows(self) -> bool:
        """Check for tombstones. Streaming readers receive every row version, so deleted rows would reappear."""
        return not self.versions().where("_deleted").isEmpty()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(*self.keys).write.options(**SMALL_PAGE_OPTIONS)

    def _latest(self, versions: DataFrame) -> DataFrame:
        is_newest = (
            F.lead("_commit")
            .over(Window.partitionBy(*self.keys).orderBy(*self.newest_by))
            .isNull()
        )
        return (
            versions.withColumn("_is_newest", is_newest)
            .where("_is_newest")
            .drop("_is_newest")
        )

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        latest = self._latest(self._load(commits))
        return latest.where(~F.col("_deleted")) if commits[-1].first == 1 else latest


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the `Table` or `KeyedTable` at `path`."""
    df = Table(spark, path).read()
    if "_commit" not in df.columns:
        return df
    schema_ddl = df.drop("_commit", "_deleted").schema.toDDL()
    return KeyedTable(spark, path, schema_ddl, **df.schema["_commit"].metadata).read()


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `path`, which may be a table written by a job or any Parquet file or directory."""
    table = Table(spark, path, schema)
    return (
        read_table(spark, path).to(table.schema)
        if table.exists()
        else spark.read.schema(schema).parquet(path)
    )


def read_input_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `path` like `read_input`, but as a stream that also picks up data added later."""
    table = Table(spark, path, schema)
    if table.exists():
        return table.follow(files_per_batch)
    # Spark streams directories and globs but not single files, so wrap the basename in a glob that matches itself.
    parent, separator, basename = table.path.rpartition("/")
    return _read_file_stream(
        spark, f"{parent}{separator}{{{basename}}}", table.schema, files_per_batch
    )


def _read_file_stream(
    spark: SparkSession, pattern: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)
