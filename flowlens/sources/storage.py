"""Utilities for Hadoop-compatible file systems and the shared working folder."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _handle(self, name: str):
        return self._path_class(self.child(name))

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
        return self._files.makeQualified(self._handle(name)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._handle(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle(name))
        )

    def count(self, pattern: str) -> int:
        """Count entries matching a glob pattern. Only the count leaves the JVM, so this scales to large folders."""
        return len(
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )

    def holds_only(self, pattern: str) -> bool:
        """Return whether every entry matches a glob pattern."""
        return not self.exists() or self.count(pattern) == len(
            self._files.listStatus(self._handle(""))
        )

    def create(self, name: str = "") -> None:
        if not self.exists(name):
            self._files.mkdirs(self._handle(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and track it so that ``discard`` can delete the entry later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def new_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder and return its name. It is deleted by ``discard`` or on application exit."""
        name = self.new_name(prefix)
        self.create(name)
        self._files.deleteOnExit(self._handle(name))
        return name

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name) or not self._files.rename(
            self._handle(name), self._handle(new_name)
        ):
            raise FileExistsError(
                f"cannot create {self.child(new_name)}; is another job writing there?"
            )

    def reveal(self, staging_name: str, name: str) -> None:
        """Commit a staged file or folder by renaming it, so readers never see a partial write."""
        self.move(staging_name, name)
        self._made.discard(staging_name)
        self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._made:
            self._made.remove(name)
            self._files.delete(self._handle(name), True)
            self._files.cancelDeleteOnExit(self._handle(name))

    def overwrite(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file with the given content."""
        stream = self._files.create(self._handle(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        staging_name = self.new_name("_staged")
        self.overwrite(staging_name, content)
        self.reveal(staging_name, name)

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._handle(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Read a JSON file, initializing it from ``default_factory`` if it does not exist."""
        if not self.exists(name):
            self.write_json(name, default_factory())
        return self.read_json(name)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path for Python workers, mapping Hadoop's s3a/s3n to s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def get_working_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach and that outlives any of them: ``spark.checkpoint.dir``.

    Only a local session may go without that setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the working folder, deleted on ``scratch_scope`` exit or otherwise on application exit."""
    folder = get_working_folder(spark)
    name = folder.new_temporary(f"flowlens-{prefix}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.discard, name)
    return folder.child(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in loops and streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
