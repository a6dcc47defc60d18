"""Durable commit metadata that lets a job resume after an interruption."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from funnelwright.sources.paths import resolve_hadoop_path

_SUFFIX = ".json"


class JsonMetadataStore:
    """A folder of small named JSON entries on any Hadoop-compatible file system.

    Entries are written atomically by renaming a temporary file. Record an entry only after writing the output it
    describes: output without an entry is treated as uncommitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, self._folder = resolve_hadoop_path(spark, folder)
        self._last_number: int | None = None

    def names(self) -> list[str]:
        """Return the sorted names of all entries."""
        if not self._files.exists(self._folder):
            return []
        file_names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        ]
        return sorted(
            file_name.removesuffix(_SUFFIX)
            for file_name in file_names
            if file_name.endswith(_SUFFIX)
        )

    def last_number(self) -> int | None:
        """Return the highest entry number, assuming consecutive numbering. Cached to avoid relisting the folder."""
        if self._last_number is None:
            self._last_number = max(map(int, self.names()), default=None)
        while self._last_number is not None and self.has(str(self._last_number + 1)):
            self._last_number += 1
        return self._last_number

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self._folder, name + _SUFFIX))

    def read(self, name: str) -> dict[str, Any]:
        stream = self._files.open(self._path(self._folder, name + _SUFFIX))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def record(self, name: str, **facts: Any) -> None:
        temp_path = self._path(self._folder, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(facts).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(self._folder, name + _SUFFIX)):
            raise OSError(f"Could not record {name} in {self._folder}")
