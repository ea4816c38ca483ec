"""File system operations on local paths and cluster URIs such as ``hdfs://``."""

import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

PARALLEL_MOVES = 16


class Location:
    """A path bound to the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for use with Spark readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.absolute().uri.rpartition("/")[0])

    @property
    def depth(self) -> int:
        return self._system.makeQualified(self._path).depth()

    def absolute(self) -> "Location":
        return Location(self.spark, self._system.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds_any(self, names: Iterable[str]) -> bool:
        glob_pattern = f"{self.pattern}/{{{','.join(names)}}}"
        matches = self._system.globStatus(self._java("fs.Path")(glob_pattern))
        return matches is not None and len(matches) > 0

    def total_size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._java("fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        return sorted(path.getName() for path in paths)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._make_new_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def draft_folder(self) -> Iterator["Location"]:
        """Create a hidden, uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self / f"_draft-{uuid.uuid4().hex}"
        temp_dir._make_new_folder()
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories created by this run."""
        self._system.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        """Move into an existing directory on the same file system, without overwriting."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def move_entries(self, names: Iterable[str], target_dir: "Location") -> None:
        """Move the named entries into ``target_dir``, which must not already contain those names."""
        hadoop_path = self._java("fs.Path")
        rename = self._system.rename

        def move_entry(name: str) -> None:
            if not rename(
                hadoop_path(f"{self.uri}/{name}"),
                hadoop_path(f"{target_dir.uri}/{name}"),
            ):
                raise OSError(f"could not move {self / name} to {target_dir}")

        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(move_entry, names))

    def move_over(self, target: "Location") -> None:
        """Rename this file, atomically overwriting the target."""
        rename_option = self._java("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._java("fs.FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(self._path, target._path, options)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    @cached_property
    def _path(self):
        return self._java("fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")
