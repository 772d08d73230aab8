"""Sink tables written once per micro-batch, safe to replay, and merged as they age.

A batch overwrites its own folder, also when it has no rows, so a retried batch replaces
what it wrote before and adds nothing twice. Readers that must not see the current batch
read those before it.

A stream leaves thousands of such folders a day. ``compact`` merges finished batches and then
names the merged folders in a manifest, a small numbered file. Readers take the folders
of the latest manifest and only those batches that are newer, so they see each row once at any
moment, and a merge that breaks off leaves everything as it was. Merged folders are merged
again as soon as newer ones have grown to their size. So there are few of them, and a row is rewritten few times.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postpulse.sources.manifests import Manifests, file_system, names_in

#: Usual size of a merged file.
FILE_BYTES = 256 << 20
#: Seconds for which replaced folders stay, so that queries which began before can end.
KEEP_REPLACED = 3600
#: Batches after which a job merges the files of its old ones.
COMPACT_EVERY = 100


@dataclass
class Merged:
    """A merged folder with all rows of the batches up to ``last`` that no folder before it has."""

    folder: str
    last: int
    size: int


class BatchTables:
    """Tables below ``root``. Several jobs may read and one may write a table, while another merges it."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", keep_replaced: float = KEEP_REPLACED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.keep_replaced = keep_replaced
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- files ------------------------------------------------------------------

    def _batches(self, name: str) -> dict[int, str]:
        return {int(n.removeprefix("batch_id=")): f"{self.path(name)}/{n}"
                for n in names_in(self.spark, self.path(name)) if n.startswith("batch_id=")}

    def _manifests(self, name: str) -> Manifests:
        return Manifests(self.spark, f"{self.path(name)}/_manifests")

    def _manifest(self, name: str) -> tuple[int, list[Merged]]:
        """Number and content of the latest manifest; 0 if nothing was merged yet."""
        number, content = self._manifests(name).latest()
        return number, [Merged(**m) for m in content or []]

    def _folders(self, name: str) -> tuple[int, list[Merged], dict[int, str]]:
        """Latest manifest with its number, and the folders of the batches after it."""
        while True:
            number, merged = self._manifest(name)
            upto = merged[-1].last if merged else -1
            batches = self._batches(name)
            # Another manifest may have come since; then some of these batches may be gone.
            if self._manifest(name)[0] == number:
                return number, merged, {i: p for i, p in sorted(batches.items()) if i > upto}

    # -- rows -------------------------------------------------------------------

    def write(self, name: str, df: DataFrame, batch_id: int, sort_by: list[str] | None = None) -> None:
        """Replace this batch's rows of the table with ``df``. A batch that was merged is finished and stays as it is."""
        merged = self._manifest(name)[1]
        if merged and batch_id <= merged[-1].last:
            return
        out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if sort_by:
            # Clustered by key, so min/max statistics let later readers skip
            # row groups outside a key range.
            out = out.sortWithinPartitions(*sort_by)
        path = f"{self.path(name)}/batch_id={batch_id}"
        out.write.mode("overwrite").format(self.fmt).save(path)
        self._made.add(path)

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        full = StructType(schema.fields + [StructField("batch_id", LongType())])
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).format(self.fmt).load(paths)

    def read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """All rows of the table (or of the batches before ``before``), with their batch_id."""
        _, merged, batches = self._folders(name)
        paths = [m.folder for m in merged] + [p for i, p in batches.items() if before is None or i < before]
        df = self._load(schema, paths)
        return df if before is None else df.where(F.col("batch_id") < before)

    def read_batch(self, name: str, schema: StructType, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        _, merged, batches = self._folders(name)
        paths = [batches[batch_id]] if batch_id in batches else [m.folder for m in merged if batch_id <= m.last][:1]
        return self._load(schema, paths).where(F.col("batch_id") == batch_id).drop("batch_id")

    # -- merging ----------------------------------------------------------------

    def compact(self, name: str, schema: StructType, sort_by: list[str] | None = None) -> bool:
        """Merge the finished batches of a table; True if anything was merged.

        The newest batch may still be written and is left alone. Of two merges at the same time, one
        gives way. Replaced folders are removed after ``keep_replaced`` seconds if this
        object wrote them; those of earlier runs stay, unread, until somebody removes them.
        """
        self._remove_replaced()
        number, merged, batches = self._folders(name)
        finished = list(batches.items())[:-1]
        if len(finished) < 2:
            return False
        taken = [path for _, path in finished]
        size = sum(fs.getContentSummary(path).getLength() for path, fs in (file_system(self.spark, t) for t in taken))
        while merged and merged[-1].size <= size:
            older = merged.pop()
            taken, size = [older.folder, *taken], size + older.size
        rows, files = self._load(schema, taken), -(-size // FILE_BYTES)
        rows = rows.repartitionByRange(files, *(sort_by or ["batch_id"])) if files > 1 else rows.coalesce(1)
        folder = f"{self.path(name)}/merged-{uuid.uuid4().hex}"
        rows.sortWithinPartitions(*(sort_by or ["batch_id"])).write.format(self.fmt).save(folder)
        self._made.add(folder)
        content = [asdict(m) for m in [*merged, Merged(folder, finished[-1][0], size)]]
        if not self._manifests(name).add(number + 1, content):
            self._replaced.append((time.time(), folder))
            return False
        self._made.add(self._manifests(name).path(number + 1))
        self._replaced += [(time.time(), path) for path in [*taken, self._manifests(name).path(number)]]
        return True

    def _remove_replaced(self) -> None:
        due = [path for since, path in self._replaced if since + self.keep_replaced <= time.time()]
        self._replaced = [(since, path) for since, path in self._replaced if path not in due]
        for path in self._made.intersection(due):
            hadoop_path, fs = file_system(self.spark, path)
            fs.delete(hadoop_path, True)
            self._made.discard(path)


class Compactor:
    """Merges the old batches of a store every so many batches, beside the stream."""

    def __init__(self, store, every: int = COMPACT_EVERY):
        self.store, self.every = store, every
        self._pool = ThreadPoolExecutor(1)
        self._merge: Future | None = None

    def after(self, batch_id: int) -> None:
        """Begin a merge if it is time and none is running. A failed merge fails the job at the next one."""
        if batch_id % self.every == self.every - 1 and (self._merge is None or self._merge.done()):
            self.wait()
            self._merge = self._pool.submit(self.store.compact)

    def wait(self) -> None:
        if self._merge is not None:
            self._merge.result()
