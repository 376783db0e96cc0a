"""Immutable, versioned output folders.

Nothing is overwritten in place. Each write goes to a new subfolder and becomes visible only once
its commit record exists, so an interrupted job never exposes partial output to readers,
and every earlier version stays readable.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from pricetide.sources import storage


@dataclass(frozen=True)
class Version:
    """A single versioned write. ``notes`` holds small commit metadata, such as row counts."""

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """Manages the numbered versions under ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self._read: dict[int, Version] = {}

    def numbers(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def count(self) -> int:
        """Count versions without a directory listing. Assumes consecutive numbering from 0."""
        limit = 1
        while self.has(limit - 1):
            limit *= 2
        return bisect_left(
            range(limit), True, limit // 2, key=lambda number: not self.has(number)
        )

    def get(self, number: int) -> Version:
        if number not in self._read:
            commit = json.loads(
                storage.read_text(self.spark, self._record_path(number))
            )
            self._read[number] = Version(
                number, f"{self.root}/{commit['folder']}", commit["notes"]
            )
        return self._read[number]

    def has(self, number: int) -> bool:
        return storage.exists(self.spark, self._record_path(number))

    def latest(self, as_of: int | None = None) -> Version | None:
        """Return the latest committed version, optionally at or before version ``as_of``."""
        numbers = [
            number for number in self.numbers() if as_of is None or number <= as_of
        ]
        return self.get(numbers[-1]) if numbers else None

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a version to write into, and commit it if the block ends without an error."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        folder = f"v{number:06d}-{uuid4().hex[:8]}"
        version = Version(number, f"{self.root}/{folder}")
        yield version
        commit_json = json.dumps(
            {"folder": folder, "notes": version.notes}, default=str
        )
        storage.create_text(self.spark, self._record_path(number), commit_json)

    def write_once(
        self, write_fn: Callable[[Version], object], number: int = 0
    ) -> Version:
        """Return version ``number``, creating it with ``write_fn`` unless already committed."""
        if not self.has(number):
            with self.new_version(number) as version:
                write_fn(version)
        return self.get(number)

    def _record_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:06d}.json"
