"""Locating and reading the input tables of a data folder.

Fitted statistics (cleaning statistics, tier cut points, the balance proxy)
are kept per process, keyed by the identity of the input files (path, size
and modification time of every file).  Queries over unchanged inputs reuse
them instead of refitting; a changed or replaced file changes the key and
triggers a refit.  Only the fitted numbers are kept, never data.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import CleaningModel, fit_cleaning
from ..operators.features import engineer_features
from ..schemas import LOANS_SCHEMA, REPAYMENTS_SCHEMA, SCENARIOS_SCHEMA
from ..sources.extracts import read_combined


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_FITTED: dict[tuple, Any] = {}


def input_signature(spark: SparkSession, *paths: str) -> tuple:
    """(path, size, modification time) of every file under ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            sig.append((path, None, None))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            sig.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(sig, key=repr))


def fitted(spark: SparkSession, kind: str, paths: tuple[str, ...], fit: Callable[[], Any]) -> Any:
    """Fit once per process for unchanged input files (see module docstring)."""
    key = (kind, input_signature(spark, *paths))
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def extract_paths(data_dir: str) -> tuple[str, str]:
    """The two borrower extract files of ``data_dir``."""
    return table_path(data_dir, "borrower_train"), table_path(data_dir, "borrower_test")


def cleaning_model(spark: SparkSession, data_dir: str) -> CleaningModel:
    """Cleaning statistics fitted over both extracts of ``data_dir``."""
    return fitted(spark, "cleaning", extract_paths(data_dir),
                  lambda: fit_cleaning(raw_population(spark, data_dir)))


def raw_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both borrower extracts, typed, NaN-normalised and tagged (R)."""
    return read_combined(spark, table_path(data_dir, "borrower_train"),
                         table_path(data_dir, "borrower_test"))


def borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, feature-engineered borrowers table (B)."""
    return engineer_features(cleaning_model(spark, data_dir).transform(raw_population(spark, data_dir)))


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book, read with its declared schema."""
    return spark.read.schema(LOANS_SCHEMA).parquet(table_path(data_dir, "loans"))


def repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repayment event feed, read with its declared schema."""
    return spark.read.schema(REPAYMENTS_SCHEMA).parquet(table_path(data_dir, "repayments"))


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection-policy scenarios, read with their declared schema."""
    return spark.read.schema(SCENARIOS_SCHEMA).parquet(table_path(data_dir, "collection_scenarios"))
