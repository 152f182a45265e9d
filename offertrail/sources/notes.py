"""A small, crash-safe JSON metadata file for tracking job progress."""

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from offertrail.sources import files


@dataclass(frozen=True)
class MetadataFile:
    """Alternates writes between two files, so an interrupted write leaves the last version intact."""

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the latest fully written content, or an empty dict if there is none."""
        return self._newest()[1]

    def write(self, content: dict) -> None:
        version = self._newest()[0] + 1
        files.write_text(
            self.spark, f"{self.path}.{version % 2}", json.dumps([version, content])
        )

    def _newest(self) -> tuple[int, dict]:
        versions = [(0, {})]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                versions.append(
                    json.loads(files.read_text(self.spark, f"{self.path}.{slot}") or "")
                )
        return max(versions, key=lambda version: version[0])
