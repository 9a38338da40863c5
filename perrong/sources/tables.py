"""Batch and streaming readers for the tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a folder of files).  Every read declares its schema, so Spark does
not sample files to infer types and streaming reads are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of data folder ``root`` as a stream of its files.

    New files landing in the table's folder become new micro-batches.  A
    table stored as one file is streamed from its parent folder with a
    file-name filter, since a file stream watches folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def stream_folder(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files holding rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
