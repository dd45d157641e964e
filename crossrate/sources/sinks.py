"""Parquet sinks that never overwrite what a run reads.

Writing over the path being read deletes the input before the job has
finished reading it.  Every table is therefore written to its own folder
under a run-specific version, and a later run writes a new version instead of
replacing the old one.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from crossrate.session import shared_folder


class TableExistsError(RuntimeError):
    """Raised when a sink would write over an existing table version."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as zstd Parquet to ``path``; refuses to replace data by default."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def new_version() -> str:
    """A fresh version label, unique per run."""
    return uuid.uuid4().hex[:12]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back, which cuts its lineage."""
    path = write_table(df, f"{shared_folder(df.sparkSession)}/{name}-{new_version()}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LayerStore:
    """Versioned folders for the lake's layers: ``<root>/<layer>/<table>/v=<version>``.

    ``put`` writes a table once and returns a DataFrame that reads it back,
    which also cuts the lineage of everything computed before it.
    """

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or new_version()
        self.written: dict[str, str] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v={self.version}"

    def put(self, layer: str, table: str, df: DataFrame,
            partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(layer, table)
        if _exists(self.spark, path):
            raise TableExistsError(path)
        write_table(df, path, partition_by)
        self.written[table] = path
        return self.spark.read.parquet(path)

    def put_many(self, items: list[tuple], parallelism: int = 8) -> dict[str, DataFrame]:
        """Write independent tables concurrently: ``(layer, table, df[, partition_by])`` items.

        Each write is its own Spark job submitted from its own driver thread,
        so small tables of one layer share the cluster instead of queueing.
        """
        def one(item):
            layer, table, df = item[:3]
            return table, self.put(layer, table, df, item[3] if len(item) > 3 else None)
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
            return dict(pool.map(one, items))

    def row_counts(self, parallelism: int = 8) -> list[tuple[str, int]]:
        """(table, rows) of every table written so far."""
        def one(item):
            name, path = item
            return name, self.spark.read.parquet(path).count()
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(one, list(self.written.items())))

    def get(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.written[table])
