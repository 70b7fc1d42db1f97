"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def table_schema(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    """Schema from the Parquet footers, for streaming reads that need one."""
    return read_table(spark, base_dir, name).schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream: every file present or added later is read once.

    A table stored as a folder of files is streamed from that folder; a
    table stored as a single file is streamed from its parent folder,
    filtered to that file name.
    """
    reader = spark.readStream.schema(table_schema(spark, base_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
