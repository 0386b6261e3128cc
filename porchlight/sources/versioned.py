"""Versioned Parquet tables with atomic overwrites and upserts."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from porchlight import schemas
from porchlight.frames import create_empty_df
from porchlight.sources import files


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table where each write creates a new directory and commits it with a numbered manifest.

    An interrupted job leaves the previous manifest current. An upsert writes only its own rows, as
    a delta partitioned by ``part``: an integer derived from the key, such as a day or a hash bucket.
    Once a partition has ``max_changes`` deltas at one level, only those are compacted into a single
    delta at the next level. Each row is therefore rewritten a logarithmic number of times, and
    never because another partition changed.

    Nothing is deleted: directories not referenced by the latest manifest can be expired. Concurrent
    writers are not supported. ``origin`` is the path of a plain Parquet table that, if it exists,
    provides the initial rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    max_changes: int = 10
    origin: str | None = None
    part: Column | None = None

    def read(self, parts_of: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes.

        If ``parts_of`` is given, only the partitions that its keys map to are read.
        """
        manifest = self._state()
        deltas, base_df = manifest["changes"], create_empty_df(self.spark, self.schema)
        if base_path := self._whole_folder(manifest):
            base_df = self.spark.read.schema(self.schema).parquet(base_path)
        if parts_of is not None and self.part is not None and (base_path or deltas):
            partitions = [
                part for (part,) in parts_of.select(self.part).distinct().collect()
            ]
            deltas = {
                part: deltas[part] for part in map(str, partitions) if part in deltas
            }
            base_df = base_df.filter(self.part.isin(partitions))
        if not deltas:
            return base_df
        latest_df = self._latest(
            [(part, name) for part in deltas for name, _ in deltas[part]]
        )
        unchanged_df = base_df.join(latest_df, list(self.key), "left_anti")
        return unchanged_df.select(*self.schema.names).union(
            latest_df.select(*self.schema.names)
        )

    def whole_folder(self) -> str | None:
        """Return the path of the latest base version: plain Parquet that excludes later upserts."""
        return self._whole_folder(self._state())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        version = self._state()["number"] + 1
        dir_name = _version_dir_name(version, "whole")
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{dir_name}")
        self._publish({"number": version, "whole": dir_name, "changes": {}})

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows`` by key. Keys must be unique and non-null."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by.")
        manifest, level = self._state(), 0
        manifest["number"] += 1
        while rows is not None:
            dir_name = _version_dir_name(manifest["number"], "changes")
            to_compact = []
            for part in self._write_changes(rows, dir_name, manifest["number"]):
                deltas = manifest["changes"].setdefault(part, [])
                deltas.append([dir_name, level])
                level_dirs = [
                    name for name, delta_level in deltas if delta_level == level
                ]
                if len(level_dirs) >= max(2, self.max_changes):
                    del deltas[-len(level_dirs) :]
                    to_compact += [(part, name) for name in level_dirs]
            rows, level = self._latest(to_compact) if to_compact else None, level + 1
        self._publish(manifest)

    def _write_changes(self, rows: DataFrame, dir_name: str, version: int) -> list[str]:
        """Write ``rows`` as a partitioned delta and return the partition values written."""
        part = lit(0) if self.part is None else self.part
        delta_df = rows.select(
            *self.schema.names,
            lit(version).cast("long").alias("_version"),
            part.alias("_part"),
        )
        if self.part is not None:
            delta_df = delta_df.hint("rebalance", "_part")
        delta_df.write.partitionBy("_part").parquet(f"{self.path}/{dir_name}")
        entries = files.list_names(self.spark, f"{self.path}/{dir_name}")
        return [
            entry.removeprefix("_part=")
            for entry in entries
            if entry.startswith("_part=")
        ]

    def _latest(self, deltas: list[tuple[str, str]]) -> DataFrame:
        """Return the latest row per key from the given ``(partition, directory name)`` pairs."""
        paths = [f"{self.path}/{name}/_part={part}" for part, name in deltas]
        delta_schema = schemas.columns(self.schema, _version=schemas.BIGINT)
        rows = self.spark.read.schema(delta_schema).parquet(*paths)
        if len({part for part, _ in deltas}) == len(deltas):
            return rows
        latest_first = Window.partitionBy(*self.key).orderBy(desc("_version"))
        return rows.withColumn("_age", row_number().over(latest_first)).filter(
            "_age = 1"
        )

    def _whole_folder(self, manifest: dict) -> str | None:
        if manifest["whole"]:
            return f"{self.path}/{manifest['whole']}"
        return (
            self.origin
            if self.origin and files.exists(self.spark, self.origin)
            else None
        )

    def _state(self) -> dict:
        if version := files.find_last_sequence_number(
            self.spark, f"{self.path}/_notes"
        ):
            return json.loads(
                files.read_text(self.spark, f"{self.path}/_notes/{version}")
            )
        return {"number": 0, "whole": None, "changes": {}}

    def _publish(self, manifest: dict) -> None:
        files.write_text(
            self.spark, f"{self.path}/_notes/{manifest['number']}", json.dumps(manifest)
        )


def _version_dir_name(version: int, kind: str) -> str:
    return f"{version:010d}-{uuid.uuid4().hex[:8]}-{kind}"
