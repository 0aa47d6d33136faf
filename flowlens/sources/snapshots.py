"""Versioned Parquet snapshots for state that changes between batches, without a table format.

A writer adds new data folders alongside the existing ones, then commits a numbered JSON manifest that lists the
active folders. Until the manifest exists, readers and restarted jobs see the complete previous snapshot.
"""

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.sources.storage import Folder

_NOTES = "notes"
_CURRENT = "_in_force"
_SETTINGS = "settings.json"
# Number of snapshots to retain for readers that started before the latest commit.
_RETAINED_SNAPSHOTS = 10


class SnapshotStore:
    """Stores one job's state snapshots in a folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._committed: deque[set[str]] = deque()

    def require_settings(self, settings: dict) -> None:
        """Save the settings on first use, and raise ``ValueError`` if later settings differ."""
        saved_settings = self.folder.remember(_SETTINGS, lambda: settings)
        if saved_settings != settings:
            raise ValueError(
                f"{self.folder.path} was begun with {saved_settings} and cannot go on with {settings}"
            )

    def settings(self) -> dict:
        if not self.folder.exists(_SETTINGS):
            raise FileNotFoundError(f"nothing has been begun at {self.folder.path}")
        return self.folder.read_json(_SETTINGS)

    def latest(self) -> dict | None:
        """Return the metadata from the latest manifest, or None before the first commit."""
        manifest_names = self.folder.names(_NOTES)
        if not manifest_names:
            return None
        manifest = self.folder.read_json(f"{_NOTES}/{manifest_names[-1]}")
        return {key: value for key, value in manifest.items() if key != _CURRENT}

    def outdated(self) -> list[str]:
        """List paths from earlier runs that no retained snapshot needs: data folders first, then their manifests.

        A job deletes only what it wrote itself, so these must be cleaned up manually. A running job's uncommitted
        folders are not in any manifest, so they are never included.
        """
        manifest_paths = [f"{_NOTES}/{name}" for name in self.folder.names(_NOTES)]
        expired = manifest_paths[:-_RETAINED_SNAPSHOTS]
        retained = manifest_paths[-_RETAINED_SNAPSHOTS:]

        def get_referenced_folders(paths: list[str]) -> set[str]:
            return {
                name
                for path in paths
                for name in self.folder.read_json(path).get(_CURRENT, ())
            }

        expired_folders = (
            get_referenced_folders(expired) - get_referenced_folders(retained)
        ) & set(self.folder.names())
        return [
            self.folder.child(name) for name in (*sorted(expired_folders), *expired)
        ]

    def write(self, df: DataFrame, prefix: str, partition_by: str | None = None) -> str:
        """Write a new data folder and return its name. It is uncommitted until a manifest references it."""
        name = self.folder.new_name(prefix)
        df.write.parquet(self.folder.child(name), partitionBy=partition_by)
        return name

    def read(self, folder_names: Iterable[str], schema: StructType | str) -> DataFrame:
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self.folder.child, folder_names))

    def commit(self, metadata: dict, active_folders: Iterable[str] = ()) -> None:
        """Commit a new manifest, and delete folders written by this instance that no retained snapshot still needs."""
        manifest_names = self.folder.names(_NOTES)
        version = (
            int(manifest_names[-1].removesuffix(".json")) + 1 if manifest_names else 0
        )
        manifest_path = f"{_NOTES}/{version:012}.json"
        self.folder.create(_NOTES)
        active_folders = sorted(set(active_folders))
        self.folder.write_json(manifest_path, {**metadata, _CURRENT: active_folders})
        self._committed.append({manifest_path, *active_folders})
        if len(self._committed) > _RETAINED_SNAPSHOTS:
            for expired_name in self._committed.popleft().difference(*self._committed):
                self.folder.discard(expired_name)
