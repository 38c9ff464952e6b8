"""Versioned stage tables in a shared folder.

A stage table lives at ``<table>/version-<millis>-<random>/``.  A version is
visible only once its ``_COMMITTED`` marker exists, and the marker is
written after all of its data, so a job stopped midway leaves the previous
version (or none) current, never a partial one.  Replacing a table writes a
new version; earlier versions stay for readers still using them, and their
retention is left to the operator, so nothing here deletes data.
"""

from __future__ import annotations

import secrets
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version of ``table``, or None."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return None
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                names.append(name)
    return f"{table.rstrip('/')}/{max(names)}" if names else None


def new_version_path(table: str) -> str:
    return f"{table.rstrip('/')}/{PREFIX}{int(time.time() * 1000):015d}-{secrets.token_hex(4)}"


def commit(spark: SparkSession, version_path: str) -> None:
    fs, p = _fs(spark, f"{version_path}/{MARKER}")
    fs.create(p, False).close()


def write_version(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a fresh version folder, then commit it."""
    path = new_version_path(table)
    write(path)
    commit(spark, path)
    return path


def write_table(df: DataFrame, table: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new committed version of ``table``; returns the version path."""
    def _write(path: str) -> None:
        w = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    return write_version(df.sparkSession, table, _write)


def replace_csv_files(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each DataFrame, which must have one partition, as the single headered file ``<folder>/<name>.csv``.

    All files are written aside first and then renamed over those of earlier
    runs, so a job that stops while writing leaves the earlier files as they were.
    """
    spark = next(iter(tables.values())).sparkSession
    hadoop, aside = spark.sparkContext._jvm.org.apache.hadoop.fs, f"{folder.rstrip('/')}/_writing-{secrets.token_hex(6)}"
    fs, made = _fs(spark, aside)
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    try:
        for name, df in tables.items():
            df.write.option("header", True).csv(f"{aside}/{name}")
        files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        for name in tables:
            part = next(s.getPath() for s in fs.listStatus(hadoop.Path(f"{aside}/{name}")) if s.getPath().getName().startswith("part-"))
            files.rename(part, fs.makeQualified(hadoop.Path(f"{folder.rstrip('/')}/{name}.csv")), overwrite)
    finally:
        fs.delete(made, True)  # made above


def read_table(spark: SparkSession, table: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of ``table``, or None if there is none."""
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def materialize_once(spark: SparkSession, table: str, build: Callable[[], DataFrame], refresh: bool = False,
                     schema=None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Reuse the stored stage if present (and no refresh is asked); else build and store it.

    The stored stage is returned as stored, even if its inputs changed since.
    """
    if not refresh:
        existing = read_table(spark, table, schema)
        if existing is not None:
            return existing
    path = write_table(build(), table, partition_by=partition_by)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
