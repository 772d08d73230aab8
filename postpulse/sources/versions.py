"""Stored tables that are rewritten together.

A version is a folder with some of the tables; the manifest names the folder of each table. A
rewrite changes posts and their links in one step, so no reader sees new posts with old links.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.manifests import Manifests


class TableVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._manifests = Manifests(spark, f"{self.root}/_manifests")

    def tables(self) -> dict[str, DataFrame]:
        """The tables of the latest version."""
        return {name: self.spark.read.parquet(folder) for name, folder in (self._manifests.latest()[1] or {}).items()}

    def replace(self, change) -> dict[str, DataFrame]:
        """Write the tables that ``change`` returns, given the present ones, as the next version.

        Other tables stay. If somebody else was faster, the change is made again on their version.
        Folders of earlier versions are kept.
        """
        while True:
            number, folders = self._manifests.latest()
            present = {name: self.spark.read.parquet(folder) for name, folder in (folders or {}).items()}
            new = dict(folders or {})
            for name, table in change(present).items():
                new[name] = f"{self.root}/{name}-{uuid.uuid4().hex}"
                table.write.parquet(new[name])
            if self._manifests.add(number + 1, new):
                return self.tables()
