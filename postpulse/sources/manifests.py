"""Small numbered files that name the valid folders of a table.

Whoever changes a table writes new folders first and then the next manifest, which appears whole
or not at all. Readers take the latest. Of two writers at the same time only one gets a
number; the other has to begin anew.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Hadoop's path object and file system for a path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of files and folders in a folder; none if it does not exist."""
    hadoop_path, fs = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


class Manifests:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, number: int) -> str:
        return f"{self.folder}/{number}.json"

    def latest(self) -> tuple[int, Any]:
        """Number and content of the latest manifest, or 0 and None."""
        numbers = [int(n.removesuffix(".json")) for n in names_in(self.spark, self.folder) if n.endswith(".json")]
        if not numbers:
            return 0, None
        path, fs = file_system(self.spark, self.path(max(numbers)))
        stream = fs.open(path)
        try:
            content = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return max(numbers), json.loads(content)

    def add(self, number: int, content: Any) -> bool:
        """Write a manifest; False if there is one with this number already."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        draft, fs = file_system(self.spark, f"{self.path(number)}.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(draft).toUri(), conf)
        keep_existing = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(draft, jvm.org.apache.hadoop.fs.Path(self.path(number)), keep_existing)
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True
