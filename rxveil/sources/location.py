"""Paths on the cluster's file system: local, HDFS or an object store."""

import json
import re
from os import PathLike

from pyspark.sql import SparkSession

ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")


class Location:
    """A file or folder path, with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        fs, path = self.hadoop()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def is_in(self, folder: "Location") -> bool:
        """Return whether this path is under ``folder``, comparing fully qualified paths."""
        return self._qualified().startswith(folder._qualified().rstrip("/") + "/")

    def count(self, glob: str) -> int:
        """Count the paths under this folder that match ``glob``."""
        return len(self._glob(glob))

    def find(self, glob: str) -> list[str]:
        """Return the sorted paths that match ``glob``, relative to this folder."""
        matches = (status.getPath().toString() for status in self._glob(glob))
        return sorted(
            "/".join(path.split("/")[-1 - glob.count("/") :]) for path in matches
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or replace a small UTF-8 file.

        Object stores expose a file only once it is closed, so they are written to directly.
        On other file systems, a temporary file is written and then renamed.
        """
        fs, path = self.hadoop()
        supports_atomic_rename = fs.getUri().getScheme() in ATOMIC_RENAME_SCHEMES
        write_path = path.suffix(".draft") if supports_atomic_rename else path
        stream = fs.create(write_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if supports_atomic_rename:
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            file_context.rename(write_path, path, options)

    def read_json(self) -> dict:
        """Parse a small JSON file, returning an empty dict if it is missing or empty."""
        return json.loads(self.exists() and self.read_text() or "{}")

    def write_json(self, document: dict) -> None:
        """Atomically write a JSON document using ``write_text``."""
        self.write_text(json.dumps(document, indent=2) + "\n")

    def _glob(self, glob: str):
        fs, pattern = (Location(self.spark, self.pattern) / glob).hadoop()
        return fs.globStatus(pattern) or []

    def _qualified(self) -> str:
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()
