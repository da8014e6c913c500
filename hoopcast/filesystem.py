"""Path operations on the file systems configured for the Spark session."""

import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 23


def arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path for use in tasks."""
    scheme = urlsplit(location).scheme
    path = location.removeprefix(f"{scheme}:")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, ':/@')}"
    )


class SharedPath:
    """A path accessible to all executors, backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def mounted_at(self) -> str | None:
        """Return the OS path if the file system is locally mounted, otherwise None."""
        location = str(self)
        return location.removeprefix("file:") if location.startswith("file:") else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def file_size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob `pattern`, relative to this directory."""
        statuses = self._fs.globStatus(self._hadoop.fs.Path(self._path, pattern))
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        ]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as source:
            return bytes(source.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path)) as sink:
            sink.write(text.encode())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def replace_file(self, target: "SharedPath") -> None:
        """Overwrite `target` by renaming this file, so readers never see a partial write."""
        if target.exists() and target.is_folder():
            raise IsADirectoryError(str(target))
        if self._fs.getUri().getScheme() == "file":
            # Only LocalFileSystem's rename removes the stale checksum if the new file has none.
            local_fs = self._hadoop.fs.LocalFileSystem()
            local_fs.initialize(self._fs.getUri(), self._fs.getConf())
            if not local_fs.rename(self._path, target._path):
                raise OSError(f"Could not move {self} to {target}")
            return
        rename_enum = getattr(self._hadoop.fs, "Options$Rename")
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            self._path, target._path, self._array(rename_enum, [rename_enum.OVERWRITE])
        )

    def extend_with(self, parts: Sequence["SharedPath"]) -> "SharedPath":
        """Concatenate this file with `parts` and return the resulting path. May delete `parts`.

        File systems with native concat relink blocks without copying data. Otherwise a single task
        streams the bytes through a small buffer, since a file can have only one writer.
        """
        if not parts:
            return self
        try:
            self._fs.concat(
                self._path, self._array(self._hadoop.fs.Path, [p._path for p in parts])
            )
            return self
        except UnsupportedOperationException:
            locations = [str(part) for part in (self, *parts)]

        def concat_on_executor(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"location": [_concat_files(locations)]})

        result_df = self._spark.range(1, numPartitions=1).mapInArrow(
            concat_on_executor, "location string"
        )
        return SharedPath(self._spark, result_df.collect()[0].location)

    def _array(self, java_class, items: Sequence):
        array = self._spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


def _concat_files(locations: Sequence[str]) -> str:
    """Concatenate the files into a new file next to the first, with a unique name per attempt."""
    output_location = f"{locations[0]}-{uuid4().hex}"
    filesystem, path = arrow_location(output_location)
    with filesystem.open_output_stream(path, compression=None) as sink:
        for location in locations:
            with filesystem.open_input_file(arrow_location(location)[1]) as source:
                shutil.copyfileobj(source, sink, COPY_BUFFER_BYTES)
    return output_location
