"""Staging tables on storage: each load replaces the previous one, rejected rows beside it.

A load writes a numbered folder of its own. Readers take the highest number whose staged
rows are complete, so they see the old table or the new one, and a load that stops midway
leaves the old one standing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.extracts import Source, stage


class StagingArea:
    """Staging and quarantine tables of all extracts under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _loads(self, source: Source, file: str) -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{source.staging_table}/*/{file}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        depth = file.count("/") + 2
        return sorted(int(f.getPath().toString().split("/")[-depth]) for f in found or [])

    def _read(self, source: Source, part: str) -> DataFrame | None:
        done = self._loads(source, "rows/_SUCCESS")
        return self.spark.read.parquet(f"{self.root}/{source.staging_table}/{done[-1]}/{part}") if done else None

    def load(self, source: Source, raw: DataFrame | None) -> None:
        """Stage an extract in place of the previous table; one that has not arrived (None) changes nothing."""
        if raw is None:
            return
        begun = self._loads(source, "rejected") + self._loads(source, "rows")
        folder = f"{self.root}/{source.staging_table}/{max(begun, default=0) + 1}"
        staged, rejected = stage(raw, source)
        rejected.write.parquet(f"{folder}/rejected")
        staged.write.parquet(f"{folder}/rows")

    def rows(self, source: Source) -> DataFrame | None:
        """The staged rows of the last complete load, if there was one."""
        return self._read(source, "rows")

    def rejected(self, source: Source) -> DataFrame | None:
        """The rows that the last complete load set aside, as received, with column and reason."""
        return self._read(source, "rejected")
