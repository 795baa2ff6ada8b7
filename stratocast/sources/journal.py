"""Small records beside the tables of a warehouse: state files and numbered journals.

A journal is a folder of numbered entries, one small JSON file each.  An entry
is complete when it appears and never changes, and two writers can't take the
same number: the file is written under a name of its own and then renamed,
which fails if the number is taken.  (That needs a file system with an atomic
rename, such as HDFS; on others a single process may write at a time.)
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# On a local file system a rename replaces its target, so writers in one process take turns.
_TURN = threading.RLock()


class Files:
    """JSON files under one root, on whatever file system Spark uses for it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        jvm = spark.sparkContext._jvm
        # Looking up a class by its full name takes several calls to the JVM, so each is looked up once.
        self.path, self._io = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils
        self.fs = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(f"{self.root}/{name}.json"))

    def changed(self, name: str) -> int:
        """When a value was last written, in milliseconds by the file system's clock."""
        return self.fs.getFileStatus(self.path(f"{self.root}/{name}.json")).getModificationTime()

    def read(self, name: str) -> dict | None:
        """The stored value, or None."""
        if not self.exists(name):
            return None
        stream = self.fs.open(self.path(f"{self.root}/{name}.json"))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write(self, path: str, value: dict, replace: bool) -> None:
        out = self.fs.create(self.path(path), replace)
        try:
            out.write(bytearray(json.dumps(value).encode()))
        finally:
            out.close()

    def replace(self, name: str, value: dict) -> None:
        """Store a value, whatever was there."""
        self._write(f"{self.root}/{name}.json", value, True)

    def create(self, name: str, value: dict) -> bool:
        """Store a value under a new name; False if the name is taken."""
        with _TURN:
            if self.exists(name):
                return False
            staged = f"{self.root}/_staged-{uuid.uuid4().hex}"
            self._write(staged, value, False)
            folder = self.path(f"{self.root}/{name}.json").getParent()
            self.fs.mkdirs(folder)
            return self.fs.rename(self.path(staged), self.path(f"{self.root}/{name}.json"))


class Journal:
    """Entries 1, 2, 3, ... without gaps."""

    def __init__(self, files: Files, name: str):
        self.files = files
        self.name = name

    def entry(self, number: int) -> dict | None:
        return self.files.read(f"{self.name}/{number}")

    def last(self) -> int:
        """The highest number, found by doubling and halving, so that no listing grows with the history."""
        taken = lambda number: self.files.exists(f"{self.name}/{number}")
        high = 1
        while taken(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if taken(middle) else (low, middle)
        return low

    def add(self, make: Callable[[dict | None], dict]) -> dict:
        """Add the entry that ``make`` derives from the last one; another writer's entry in between is seen."""
        while True:
            number = self.last()
            entry = {"number": number + 1} | make(self.entry(number) if number else None)
            if self.files.create(f"{self.name}/{number + 1}", entry):
                return entry
