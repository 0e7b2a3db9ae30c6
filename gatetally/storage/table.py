"""Versioned Parquet tables with atomic commits: write new data files, then publish a manifest.

    <table>/data/load=<name>/<partition>=<day>/*.parquet    immutable data files
    <table>/versions/<number>.json                          manifest of data folders and files
    <table>/schema.json                                     table spec, for external tools

Plain Parquet has no MERGE, and an in-place overwrite leaves a partial table if the job fails. Here
readers get snapshot isolation: they see the old version until the next manifest exists, and a
DataFrame stays pinned to the version it was created from. Only files containing a changed key are
rewritten.

Writes within one application are serialized by a lock. A write that conflicts with another
application's commit is retried against the new version. Writes never delete files; `superseded`
lists what retention may remove.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass, field
from functools import wraps
from threading import Lock, RLock
from typing import NamedTuple
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatetally.operators.bulk import split_bulk_rows, find_bulk_files
from gatetally.operators.days import ALL_DAYS, Days, DaySelection
from gatetally.operators.joins import (
    bloom_filter_candidates,
    anti_join,
    bloom_semi_join,
    bloom_filter_misses,
    filter_by_key_range,
)
from gatetally.operators.merge import Resolver, find_differing_keys, replace_matching
from gatetally.session import cached
from gatetally.storage import live_views
from gatetally.storage.files import Folder
from gatetally.storage.spec import TableSpec

log = logging.getLogger(__name__)

_LOAD = "load"
_FILE = "_file"

_MAX_RETRIES = 20
_write_locks: WeakValueDictionary = WeakValueDictionary()
_write_locks_guard = Lock()

# High enough that most dates get their own shuffle partition, so splitting a skewed partition
# does not create extra files for other dates.
_SHUFFLE_SLOTS = 1024

# IDs and hashes are hex strings, which Snappy compresses poorly.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class IdempotencyKey(NamedTuple):
    """Identifies a write that must not be applied twice, such as a streaming micro-batch."""

    writer: str
    number: int = 0


class VersionBookmark(NamedTuple):
    """A version number and its file count, which lets a later reader detect deleted files."""

    version: int
    files: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_steps: dict[str, int] = field(default_factory=dict)

    def includes(self, step: IdempotencyKey | None) -> bool:
        return step is not None and self.last_steps.get(step.writer, -1) >= step.number


class ConcurrentWriteError(FileExistsError):
    """Raised when another writer has already committed the target version."""


def _with_lock_and_retry(write: Callable) -> Callable:
    @wraps(write)
    def wrapper(table: "Table", *args: object, **kwargs: object):
        with table._turn:
            for _ in range(_MAX_RETRIES):
                try:
                    return write(table, *args, **kwargs)
                except ConcurrentWriteError:
                    log.info("%s was changed meanwhile; writing again", table.spec.name)
            return write(table, *args, **kwargs)

    return wrapper


class Table:
    """A versioned Parquet table defined by a `TableSpec` and stored at `path`.

    Before the first write, reads return `seed`, or no rows if there is none. The first write also
    persists the seed, so bootstrapping from existing data needs no separate copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._seed = seed
        self._known: _Version | None = None
        self._whole: tuple[_Version, DataFrame] | None = None
        self.location = self.folder.full_path
        with _write_locks_guard:
            self._turn = _write_locks.setdefault(self.location, RLock())

    @property
    def version(self) -> int:
        """The current version number, which equals the number of commits."""
        return self._current().number

    @property
    def has_files(self) -> bool:
        return bool(self._current().folders)

    def includes(self, step: IdempotencyKey | None) -> bool:
        return self._current().includes(step)

    def read(self, days: DaySelection = ALL_DAYS) -> DataFrame:
        """Read the current version, pruned to the partitions that cover `days`."""
        return self.read_with_bookkeeping(days).select(self.spec.columns)

    def read_with_bookkeeping(self, days: DaySelection = ALL_DAYS) -> DataFrame:
        version = self._current()
        if days != ALL_DAYS:
            return self._rows(version, self._folders_of(version, days))
        return self._opened(version)

    def read_at(
        self, version_number: int, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a specific version. With `keys_df`, read only matching rows, skipping other files."""
        version = self._numbered(version_number)
        if keys_df is None:
            return self._opened(version)
        files = _find_files_with_keys(
            keys_df, self._near(keys_df, version, version.folders)
        )
        return bloom_semi_join(self._rows(version, files), keys_df)

    def mark(self) -> VersionBookmark:
        version = self._current()
        return VersionBookmark(version.number, len(self._opened(version).inputFiles()))

    def changed_between(
        self, start: VersionBookmark, end: VersionBookmark, column: str
    ) -> DataFrame | None:
        """Return the `column` values whose rows differ between two versions, skipping shared files.

        Returns None if retention has deleted any file of the `start` version.
        """
        before = self._numbered(start.version)
        after = self._numbered(end.version)
        dropped = set(before.folders) - set(after.folders)
        if not all(self.folder.has(f"data/{name}") for name in dropped):
            return None
        old_files = self._files_of(dropped)
        new_files = self._files_of(set(after.folders) - set(before.folders))
        if start.files - len(old_files) != end.files - len(new_files):
            return None
        removed_df = self._rows(before, sorted(old_files - new_files))
        added_df = self._rows(after, sorted(new_files - old_files))
        return find_differing_keys(removed_df, added_df, [column])

    def read_all_files(self) -> DataFrame:
        """Read all data files, including superseded ones, with each row's source file in `path`."""
        folders = self._written_folders()
        if not folders:
            return self._no_rows().withColumn("path", lit(""))
        return self._scan(folders).withColumn("path", col("_metadata.file_path"))

    @_with_lock_and_retry
    def create(self) -> None:
        """Create the table with its seed rows if it does not exist."""
        version = self._current()
        if self._is_seed(version):
            self._append(version, self._no_rows())
        elif version.number == 0:
            self._publish(version, None)

    @_with_lock_and_retry
    def replace(self, df: DataFrame, step: IdempotencyKey | None = None) -> None:
        version = self._current()
        if not version.includes(step):
            self._publish(version, df, dropping=version.folders, step=step)

    @_with_lock_and_retry
    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the stored rows, bookkeeping columns included, and overwrite them."""
        version = self._current()
        existing_df = (
            self._rows(version, version.folders) if version.number else self._no_rows()
        )
        self._publish(version, transform(existing_df), dropping=version.folders)

    @_with_lock_and_retry
    def append(self, df: DataFrame, step: IdempotencyKey | None = None) -> None:
        version = self._current()
        if not version.includes(step):
            self._append(version, df, step)

    @_with_lock_and_retry
    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str] = (),
        days: DaySelection = ALL_DAYS,
    ) -> DataFrame:
        """Append and return the rows whose `key_columns` (default: table key) are not yet stored.

        `days` limits the duplicate check to the partitions that could contain a match.
        """
        version = self._current()
        existing_df = self._rows(version, self._folders_of(version, days))
        new_df = anti_join(
            self.spec.conform(df), existing_df.select(*(key_columns or self.spec.key))
        )
        self._append(version, new_df)
        return new_df.select(self.spec.columns)

    @_with_lock_and_retry
    def merge(
        self,
        df: DataFrame,
        resolver: Resolver | None = None,
        step: IdempotencyKey | None = None,
    ) -> None:
        """Upsert one row per key, replacing all existing rows with that key.

        `resolver` may first filter or modify the source rows based on the existing ones. If no
        rows remain, nothing is written.
        """
        version = self._current()
        key_columns = self.spec.key
        if version.includes(step):
            return
        with ExitStack() as stack:
            source_df = stack.enter_context(cached(self.spec.conform(df)))
            max_rows_per_key = (
                source_df.groupBy(*key_columns).count().agg(F.max("count")).first()[0]
            )
            if max_rows_per_key is None:
                return self.create()
            if max_rows_per_key > 1:
                raise ValueError(
                    f"the source for {self.spec.name} has several rows for one key"
                )
            keys_df = source_df.select(*key_columns)
            candidates_df = self._near(keys_df, version, version.folders)
            if resolver:
                existing_df = (
                    self._rows(version, [])
                    if candidates_df is None
                    else candidates_df.drop(_FILE)
                )
                source_df = stack.enter_context(
                    cached(
                        resolver(
                            bloom_semi_join(existing_df, keys_df),
                            source_df,
                            key_columns,
                        )
                    )
                )
                keys_df = source_df.select(*key_columns)
            self._swap(
                version,
                _find_files_with_keys(keys_df, candidates_df),
                keys_df,
                source_df,
                step,
            )

    @_with_lock_and_retry
    def swap(
        self, keys_df: DataFrame, df: DataFrame, days: DaySelection = ALL_DAYS
    ) -> None:
        """Atomically replace the rows matching `keys_df`, which must be within `days`, with `df`."""
        version = self._current()
        with cached(keys_df.distinct()) as delete_keys_df:
            candidates_df = self._near(
                delete_keys_df, version, self._folders_of(version, days)
            )
            self._swap(
                version,
                _find_files_with_keys(delete_keys_df, candidates_df),
                delete_keys_df,
                df,
            )

    def delete(self, keys_df: DataFrame) -> None:
        self.swap(keys_df, self._no_rows())

    @_with_lock_and_retry
    def compact(self, most_folders: int = 8) -> None:
        """Compact partitions that are fragmented across more than `most_folders` load folders."""
        version = self._current()
        folder_counts = Counter(
            map(_partition_of, set(map(_folder_of, version.folders)))
        )
        fragmented = [
            name
            for name in version.folders
            if folder_counts[_partition_of(name)] > most_folders
        ]
        if fragmented:
            self._publish(version, self._rows(version, fragmented), dropping=fragmented)

    def superseded(self) -> list[str]:
        """Return the paths of data folders and files not referenced by the current version."""
        return self._paths(self._unused())

    @_with_lock_and_retry
    def remove_own_superseded(self) -> None:
        """Delete superseded data written by this instance. Reading a past version then fails."""
        for name in self._unused():
            self.folder.remove_if_made_here(f"data/{name}")

    def _written_folders(self) -> list[str]:
        return [
            name
            for load_folder in self.folder.names("data")
            for name in self._folders_in(load_folder)
        ]

    def _unused(self) -> list[str]:
        return self._without(self._written_folders(), self._current().folders)

    def _without(self, entries: Sequence[str], excluded: Sequence[str]) -> list[str]:
        """Subtract `excluded` from `entries`, expanding partly excluded folders into their files."""
        expanded_folders = set(map(_folder_of, set(excluded) - set(entries)))
        return sorted(
            (set(entries) - expanded_folders | self._files_of(expanded_folders))
            - set(excluded)
        )

    def _files_of(self, entries: Collection[str]) -> set[str]:
        paths = self._scan(sorted(entries)).inputFiles() if entries else []
        return {path.rpartition("/data/")[2] for path in paths}

    def _opened(self, version: _Version) -> DataFrame:
        """Return a version's full DataFrame, memoized to avoid listing its folders again."""
        snapshot = self._whole
        if snapshot is None or snapshot[0] is not version:
            snapshot = self._whole = version, self._rows(version, version.folders)
        return snapshot[1]

    def _numbered(self, version_number: int) -> _Version:
        if (current := self._current()).number == version_number:
            return current
        return (
            self._load(_version_file_name(version_number))
            if version_number
            else _Version()
        )

    def _current(self) -> _Version:
        if self._known is None:
            manifest_names = self.folder.names("versions")
            self._known = (
                self._load(manifest_names[-1]) if manifest_names else _Version()
            )
        while self.folder.has(f"versions/{_version_file_name(self._known.number + 1)}"):
            self._known = self._load(_version_file_name(self._known.number + 1))
        return self._known

    def _load(self, manifest_name: str) -> _Version:
        return _Version(
            **json.loads(self.folder.read_text(f"versions/{manifest_name}"))
        )

    def _folders_of(self, version: _Version, days: DaySelection) -> list[str]:
        if days == ALL_DAYS or self.spec.partitioning is None:
            return version.folders
        start_of = self.spec.partitioning.start_of
        if isinstance(days, Days):
            first = start_of(days.first).isoformat()
            last = days.last.isoformat()
            return [
                name for name in version.folders if first <= _partition_of(name) <= last
            ]
        partition_values = {start_of(day).isoformat() for day in days}
        return [
            name for name in version.folders if _partition_of(name) in partition_values
        ]

    def _folders_in(self, load_folder: str) -> list[str]:
        if self.spec.partitioning is None:
            return [load_folder]
        return [
            f"{load_folder}/{name}" for name in self.folder.names(f"data/{load_folder}")
        ]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.folder.path}/data/{name}" for name in folders]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self.spec.stored_schema.add(_LOAD, "string")
        partition_col = self.spec.partition_column
        if partition_col and partition_col not in schema.names:
            schema.add(partition_col, "date")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder.path}/data"
        )
        return reader.parquet(*self._paths(folders))

    def _rows(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a version, or the entire seed before the first write."""
        if self._is_seed(version):
            return self._seed.to(self.spec.stored_schema)
        return (
            self._scan(folders).to(self.spec.stored_schema)
            if folders
            else self._no_rows()
        )

    def _is_seed(self, version: _Version) -> bool:
        return version.number == 0 and self._seed is not None

    def _bulk_and_rest(
        self, df: DataFrame, files: Sequence[str] = ()
    ) -> Sequence[DataFrame]:
        """Split the seed or `files` into rows already co-located by partition and the remainder."""
        partition_value = self.spec.partition_value()
        if not files:
            return split_bulk_rows(df, partition_value)
        bulk_files = {
            path.rpartition("/data/")[2]
            for path, _ in find_bulk_files(df, partition_value)
        }
        if not (other_files := set(files) - bulk_files):
            return df, self._no_rows()
        if not bulk_files:
            return self._no_rows(), df
        return [
            self._scan(sorted(part)).to(self.spec.stored_schema)
            for part in (bulk_files, other_files)
        ]

    def _no_rows(self) -> DataFrame:
        return self.spark.range(1).limit(0).drop("id").to(self.spec.stored_schema)

    def _near(
        self, keys_df: DataFrame, version: _Version, folders: Sequence[str]
    ) -> DataFrame | None:
        """Return rows within the key range with their file paths, or None if `folders` is empty."""
        if not folders:
            return None
        df = (
            self._opened(version)
            if folders == version.folders
            else self._rows(version, folders)
        )
        file_path = df.metadataColumn("_metadata")["file_path"]
        return filter_by_key_range(df.withColumn(_FILE, file_path), keys_df)

    def _append(
        self, version: _Version, df: DataFrame, step: IdempotencyKey | None = None
    ) -> None:
        bulk_df = None
        pending_seed_df = self._rows(version, [])
        if self.spec.partitioning and self._is_seed(version):
            bulk_df, pending_seed_df = self._bulk_and_rest(pending_seed_df)
        combined_df = pending_seed_df.unionByName(self.spec.conform(df))
        self._publish(version, combined_df, step=step, in_place=bulk_df)

    def _swap(
        self,
        version: _Version,
        touched_files: Sequence[str],
        keys_df: DataFrame,
        df: DataFrame,
        step: IdempotencyKey | None = None,
    ) -> None:
        """Replace rows matching `keys_df` with `df`, joining only existing rows that may match."""
        existing_df = self._rows(version, touched_files)
        df = self.spec.conform(df)
        if not (self.spec.partitioning and (touched_files or self._is_seed(version))):
            return self._publish(
                version, replace_matching(existing_df, keys_df, df), touched_files, step
            )
        bulk_df, remainder_df = (
            bloom_filter_misses(split_df, keys_df)
            for split_df in self._bulk_and_rest(existing_df, touched_files)
        )
        merged_df = replace_matching(
            bloom_filter_candidates(existing_df, keys_df), keys_df, df
        )
        self._publish(
            version,
            remainder_df.unionByName(merged_df),
            touched_files,
            step,
            in_place=bulk_df,
        )

    def _write(self, df: DataFrame, in_place: DataFrame | None) -> list[str]:
        """Write a new load folder. Rebalancing splits large partitions and coalesces small ones.

        The additional `in_place` rows skip the shuffle and are written by the tasks that read them.
        """
        load_folder = self.folder.new_folder(f"data/{_LOAD}=").removeprefix("data/")
        df, partition_by = self.spec.conform(df), []
        if partition_col := self.spec.partition_column:
            partition_by = [partition_col]
            df = df.withColumn(partition_col, self.spec.partition_value())
            df = df.hint("rebalance", _SHUFFLE_SLOTS, partition_col)
            if in_place is not None:
                unshuffled_df = self.spec.conform(in_place)
                df = df.union(
                    unshuffled_df.withColumn(partition_col, self.spec.partition_value())
                )
        if self.spec.cluster_by:
            df = df.sortWithinPartitions(*partition_by, *self.spec.cluster_by)
        df.write.options(**_COMPRESSION).partitionBy(*partition_by).parquet(
            *self._paths([load_folder])
        )
        return self._folders_in(load_folder)

    def _publish(
        self,
        base_version: _Version,
        df: DataFrame | None,
        dropping: Sequence[str] = (),
        step: IdempotencyKey | None = None,
        in_place: DataFrame | None = None,
    ) -> None:
        added_folders = [] if df is None else self._write(df, in_place)
        if base_version.number and not (added_folders or dropping):
            return
        if not self.folder.has("schema.json"):
            with suppress(FileExistsError):
                self.folder.create_text("schema.json", self.spec.as_json())
        folders = self._without(base_version.folders, dropping) + added_folders
        version = _Version(
            base_version.number + 1,
            folders,
            base_version.last_steps | dict([step] if step else []),
        )
        manifest_path = f"versions/{_version_file_name(version.number)}"
        try:
            self.folder.create_text(manifest_path, json.dumps(vars(version)))
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{self.folder.path}/{manifest_path}") from error
        self._known = version
        live_views.notify_table_changed(self.location)


def _find_files_with_keys(
    keys_df: DataFrame, candidates_df: DataFrame | None
) -> list[str]:
    """Find files containing the keys. Reads only key columns and collects only file paths."""
    matches = (
        []
        if candidates_df is None
        else bloom_semi_join(candidates_df, keys_df).select(_FILE).distinct().collect()
    )
    return [path.rpartition("/data/")[2] for (path,) in matches]


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _folder_of(part: str) -> str:
    return part.rpartition("/")[0] if part.endswith(".parquet") else part


def _partition_of(part: str) -> str:
    return _folder_of(part).partition("/")[2].partition("=")[2]
