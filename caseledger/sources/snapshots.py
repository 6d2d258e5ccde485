"""Atomic publishing of job output as versioned snapshots.

Each run writes a new numbered folder and commits it by adding a small manifest. The current
snapshot is the latest one that has a manifest and no rollback marker. Data is never overwritten or
moved, so a run can read the snapshot it replaces, and a crashed run leaves only an uncommitted
folder that readers ignore. A store supports one writer at a time.

For readers without this library, ``_CURRENT.json`` in the store mirrors the current manifest.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from caseledger.filesystem import FileSystem, ManagedFolder
from caseledger.functions.sql import quoted
from caseledger.operators.frames import create_empty_df

log = logging.getLogger(__name__)

MANIFEST_FILE = "_PUBLISHED.json"
POINTER_FILE = "_CURRENT.json"
ROLLBACK_MARKER = "_WITHDRAWN"
_SNAPSHOT_NAME_PATTERN = re.compile(r"snapshot-(\d{10})-[0-9a-f]{32}")


class PublishConflictError(RuntimeError):
    """Raised when another run modified the store while this run was writing."""


@dataclass(frozen=True)
class Snapshot:
    """One version of a job's output.

    ``tables`` maps each Parquet table to its schema and ``parts`` (file or folder paths relative
    to the store). ``facts`` holds run metadata, such as row counts.
    """

    store: "SnapshotStore"
    name: str
    tables: dict[str, dict[str, Any]]
    facts: dict[str, Any]

    def path_of(self, entry: str) -> str:
        """Return the path of a table, CSV folder or file in this snapshot."""
        return f"{self.store.folder}/{self.name}/{entry}"

    def parts_of(self, table: str) -> list[str]:
        """Return a table's part paths, oldest first, or an empty list if it does not exist."""
        return self.tables[table]["parts"] if table in self.tables else []

    def schema_of(self, table: str) -> StructType:
        """Return a table's schema. Older parts lack any columns added after they were written."""
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        return self.read_parts(table, self.parts_of(table))

    def read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of a table."""
        schema = self.schema_of(table)
        if not parts:
            return create_empty_df(self.store.spark, schema)
        paths = (f"{self.store.folder}/{part}" for part in parts)
        df = self.store.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )


@dataclass(frozen=True)
class StagedSnapshot(Snapshot):
    """An uncommitted snapshot, visible only to its writer until it is published."""

    parent: Snapshot | None
    folder: ManagedFolder
    entries: list[str] = field(default_factory=list)

    def new_entry(self, name: str) -> str:
        """Reserve a folder name in this snapshot, adding a numeric suffix if it is already used."""
        self.entries.append(name)
        return (
            name
            if self.entries.count(name) == 1
            else f"{name}-{self.entries.count(name)}"
        )

    def register(
        self, table: str, schema: StructType, parts: list[str], **metadata: Any
    ) -> None:
        """Register already written parts as a table."""
        self.tables[table] = {"schema": schema.jsonValue(), "parts": parts, **metadata}

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table, optionally partitioned, and read it back."""
        self.tables.pop(table, None)
        return self.append(table, df, partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a table without copying existing data, and read back the appended rows."""
        part = f"{self.name}/{self.new_entry(table)}"
        df.write.parquet(f"{self.store.folder}/{part}", partitionBy=partition_by)
        self.register(table, df.schema, [*self.parts_of(table), part])
        return self.read_parts(table, [part])

    def set_aside(self, table: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to a quarantine table and record their count in ``facts[table]``."""
        observation = Observation()
        self.append(table, rejected_df.observe(observation, expr("count(*) AS n")))
        self.facts[table] = observation.get["n"]

    def take_back(self, table: str, n_snapshots: int) -> DataFrame:
        """Remove and return the rows added by the last ``n_snapshots``, including this one."""
        parts = self.parts_of(table)
        cutoff = _parse_snapshot_number(self.name) - n_snapshots + 1
        retained_parts = [
            part for part in parts if _parse_snapshot_number(part) < cutoff
        ]
        self.tables[table] = self.tables[table] | {"parts": retained_parts}
        return self.read_parts(table, parts[len(retained_parts) :])

    def publish(self) -> None:
        """Commit this snapshot atomically, making it visible to readers."""
        if self.store.current() != self.parent:
            raise PublishConflictError(
                f"{self.store.folder} changed while this run was writing"
            )
        manifest = json.dumps({"facts": self.facts, "tables": self.tables})
        self.store.files.write_text(self.path_of(MANIFEST_FILE), manifest)
        self.store.update_pointer()
        log.info("published %s: %s", self.folder.path, self.facts)


class SnapshotStore:
    """Manages the snapshots under one folder, which is created on the first write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = FileSystem(spark, self.folder)
        self._own_folders: dict[str, ManagedFolder] = {}

    def published(self) -> Iterator[Snapshot]:
        """Yield published snapshots, newest first, skipping rolled-back and expired ones."""
        for name in reversed(self._names()):
            path = f"{self.folder}/{name}"
            if self.files.exists(f"{path}/{MANIFEST_FILE}"):
                if not self.files.exists(f"{path}/{ROLLBACK_MARKER}"):
                    manifest = json.loads(
                        self.files.read_text(f"{path}/{MANIFEST_FILE}")
                    )
                    yield Snapshot(self, name, manifest["tables"], manifest["facts"])

    def current(self) -> Snapshot | None:
        """Return the current snapshot, or None if nothing is published."""
        return next(self.published(), None)

    def require_current(self) -> Snapshot:
        """Return the current snapshot, raising ``FileNotFoundError`` if nothing is published."""
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"nothing is published in {self.folder}")
        return snapshot

    def numbered(self, number: int) -> Snapshot:
        """Return the published snapshot with the given sequence number."""
        for snapshot in self.published():
            if _parse_snapshot_number(snapshot.name) == number:
                return snapshot
        raise FileNotFoundError(f"no snapshot {number} is published in {self.folder}")

    def pointed_at(self) -> Snapshot | None:
        """Return the snapshot referenced by the pointer file, if any."""
        pointer = json.loads(self.files.read_text(f"{self.folder}/{POINTER_FILE}"))
        return pointer["snapshot"] and Snapshot(
            self, pointer["snapshot"], pointer["tables"], pointer["facts"]
        )

    def update_pointer(self) -> None:
        """Set the pointer file to the current snapshot, or to null if there is none."""
        pointer = {"snapshot": None, "facts": {}, "tables": {}}
        if current := self.current():
            pointer = {
                "snapshot": current.name,
                "facts": current.facts,
                "tables": current.tables,
            }
        self.files.replace_text(f"{self.folder}/{POINTER_FILE}", json.dumps(pointer))

    def read(self, table: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.require_current().read(table)

    def draft(self, *, keep_tables: bool = False) -> StagedSnapshot:
        """Stage the next snapshot, inheriting the current tables if ``keep_tables`` is set."""
        names, parent = self._names(), self.current()
        number = _parse_snapshot_number(names[-1]) + 1 if names else 1
        tables = dict(parent.tables) if parent and keep_tables else {}
        folder = ManagedFolder(self.files, self.folder, f"snapshot-{number:010d}")
        self._own_folders[folder.name] = folder
        return StagedSnapshot(self, folder.name, tables, {}, parent, folder)

    @contextmanager
    def publishing(self, *, keep_tables: bool = False) -> Iterator[StagedSnapshot]:
        """Yield a staged snapshot that is published on exit, or deleted if the block raises."""
        staged = self.draft(keep_tables=keep_tables)
        try:
            yield staged
            staged.publish()
        except Exception as error:
            log.error("publishing to %s failed: %s", self.folder, error)
            if not self.files.exists(staged.path_of(MANIFEST_FILE)):
                staged.folder.remove()
            raise

    def withdraw(self, reason: str) -> Snapshot | None:
        """Roll back the current snapshot, keeping its files, and return the new current one."""
        current = self.require_current()
        if _parse_snapshot_number(current.name) > 1 and not any(
            islice(self.published(), 1, 2)
        ):
            # With no snapshot left, the next run would treat the store as new and start empty.
            raise ValueError(
                f"no snapshot before {current.name} is left to fall back to"
            )
        self.files.write_text(current.path_of(ROLLBACK_MARKER), reason)
        self.update_pointer()
        return self.current()

    def expired(self, keep: int) -> list[str]:
        """List the older folders and files not referenced by the latest ``keep`` snapshots."""
        return [f"{self.folder}/{path}" for path in self._unneeded(keep)]

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` snapshots and clean up unreferenced files.

        The library deletes only files written by the same run, in this case through this instance.
        Unreferenced paths from earlier runs are returned instead, and are then safe to delete.
        This operation is safe to interrupt.
        """
        unreferenced_paths = self._unneeded(keep)
        if expired_snapshots := list(islice(self.published(), keep, None)):
            self.update_pointer()
        for snapshot in expired_snapshots:
            self.files.write_text(snapshot.path_of(ROLLBACK_MARKER), "expired")
        for name, _, entry in (path.partition("/") for path in unreferenced_paths):
            if name in self._own_folders:
                self._own_folders[name].remove(MANIFEST_FILE)
                self._own_folders[name].remove(entry)
        return self.expired(keep)

    def _unneeded(self, keep: int) -> list[str]:
        if keep < 1:
            raise ValueError("the current snapshot must be kept")
        retained = list(islice(self.published(), keep))
        referenced = {
            part for s in retained for table in s.tables for part in s.parts_of(table)
        }
        ancestors = {
            str(folder) for part in referenced for folder in PurePosixPath(part).parents
        }

        def find_unreferenced(path: str) -> Iterator[str]:
            if path in ancestors:
                for name in self.files.names_in(f"{self.folder}/{path}"):
                    yield from find_unreferenced(f"{path}/{name}")
            elif path not in referenced:
                yield path

        older_names = (
            name for name in self._names() if retained and name < retained[-1].name
        )
        return [path for name in older_names for path in find_unreferenced(name)]

    def _names(self) -> list[str]:
        """List snapshot folders. Raise on other data so it is not mistaken for an empty store."""
        names = [
            n for n in self.files.names_in(self.folder) if not n.startswith((".", "_"))
        ]
        unexpected = [
            name for name in names if not _SNAPSHOT_NAME_PATTERN.fullmatch(name)
        ]
        if unexpected:
            raise ValueError(
                f"{self.folder} is not a snapshot store: it holds {unexpected[0]}"
            )
        return names


def _parse_snapshot_number(path: str) -> int:
    """Parse the sequence number from a path that starts with a snapshot name."""
    return int(_SNAPSHOT_NAME_PATTERN.match(path)[1])
