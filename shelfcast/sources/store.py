"""Versioned result storage with atomic commits, so readers never see a partial write.

Each write goes to a new version directory (``v000001``, ``v000002``, ...) and is committed by adding a
marker file. Readers use the highest committed version. A rerun therefore replaces the result, an
interrupted write leaves the previous version current, and earlier output is never deleted.

After the commit, ``_CURRENT`` is updated with the new directory name. It tells external readers where to look and
avoids listing all versions. A crash may leave it stale or empty, so this module only uses it as a starting point.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.scalar import quoted
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import new_scratch_path, temporary_scratch

log = logging.getLogger(__name__)

COMMIT_MARKER_FILE = "_FINISHED.json"
VERSION_POINTER_FILE = "_CURRENT"


@dataclass(frozen=True)
class Version:
    """A committed write: its version number, its directory and the metadata (``notes``) in its commit marker."""

    number: int
    path: str
    notes: dict[str, Any]


@dataclass(frozen=True)
class Store:
    """A versioned, single-writer directory for one result. ``store / "name"`` returns a child store."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Store:
        """Return the store at ``path``, or a new store in scratch space if no path is given."""
        return cls(spark, path or new_scratch_path(spark))

    def __truediv__(self, name: str) -> Store:
        return Store(self.spark, f"{self.path}/{name}")

    def for_input(self, df: DataFrame) -> Store:
        """Return a child store keyed by a fingerprint of the schema and rows of ``df``, ignoring row order."""
        columns = [quoted(name) for name in df.columns]
        # xxhash64 skips nulls, so hash the null flags too to detect a value moving into an adjacent null column.
        checksum = df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*columns, *map(F.isnull, columns)))
        ).first()
        return self / f"rows-{_fingerprint((df.dtypes, *checksum))}"

    def for_settings(self, settings: object) -> Store:
        """Return a child store keyed by a fingerprint of ``repr(settings)``."""
        return self / f"settings-{_fingerprint(settings)}"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self._finished_numbers(), None) is not None

    def current(self) -> Version:
        """Return the latest committed version."""
        number = next(self._finished_numbers(), None)
        if number is None:
            raise FileNotFoundError(f"no finished result in {self.path}")
        return self.version(number)

    def version(self, number: int) -> Version:
        """Return the committed version with the given number."""
        path = self._version_path(number)
        return Version(
            number,
            path,
            json.loads(
                filesystem.read_text(self.spark, f"{path}/{COMMIT_MARKER_FILE}")
            ),
        )

    def publish(
        self, write_fn: Callable[[str], object] | None = None, **metadata: Any
    ) -> Version:
        """Call ``write_fn`` with a new version path, then commit it. Without ``write_fn``, commit only metadata."""
        number = self._last_number() + 1
        path = self._version_path(number)
        if write_fn:
            write_fn(path)
        filesystem.write_text(
            self.spark, f"{path}/{COMMIT_MARKER_FILE}", json.dumps(metadata, indent=1)
        )
        filesystem.overwrite_text(
            self.spark, f"{self.path}/{VERSION_POINTER_FILE}", path.rpartition("/")[2]
        )
        log.info("finished %s", path)
        return Version(number, path, metadata)

    def write(
        self, df: DataFrame, options: Mapping[str, str] | None = None, **metadata: Any
    ) -> DataFrame:
        """Publish ``df`` as Parquet with the given writer ``options`` and read it back."""
        writer = df.write.options(**options or {})
        return self.read(
            [self.publish(writer.parquet, schema=df.schema.jsonValue(), **metadata)]
        )

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions in a single scan, defaulting to the current version."""
        versions = versions or [self.current()]
        schema = StructType.fromJson(versions[0].notes["schema"])
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def read_appended(self) -> DataFrame:
        """Read all committed versions as a single append-only table."""
        metadata = self.current().notes
        return self.read(
            [
                Version(number, self._version_path(number), metadata)
                for number in self._finished_numbers()
            ]
        )

    def build(
        self,
        build_fn: Callable[[], DataFrame],
        options: Mapping[str, str] | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Write the DataFrame returned by ``build_fn``, then clean up the scratch data used to build it."""
        with temporary_scratch(self.spark):
            return self.write(build_fn(), options=options, **metadata)

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the current version, building it first if none has been committed."""
        return self.read() if self.exists() else self.build(build_fn)

    def report(self, **metrics: Any) -> None:
        """Log a job's metrics and publish them to the ``report`` child store."""
        for name, value in metrics.items():
            log.info("%s: %s", name, value)
        (self / "report").publish(**metrics)

    def _finished_numbers(self) -> Iterator[int]:
        for number in range(self._last_number(), 0, -1):
            if filesystem.is_file(
                self.spark, f"{self._version_path(number)}/{COMMIT_MARKER_FILE}"
            ):
                yield number

    def _last_number(self) -> int:
        """Return the highest version number, committed or not, or 0 if nothing has been written."""
        pointer = filesystem.try_read_text(
            self.spark, f"{self.path}/{VERSION_POINTER_FILE}"
        )
        names = [pointer] if pointer else filesystem.list_names(self.spark, self.path)
        number = max(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)), default=0
        )
        while filesystem.exists(self.spark, self._version_path(number + 1)):
            number += 1
        return number

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"


def _fingerprint(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
