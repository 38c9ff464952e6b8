"""Borrower extracts: typed reads, missing-value normalisation, stacking."""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from ..functions.numeric import nan_to_null
from ..schemas import DOUBLE_EXTRACT_COLUMNS, EXTRACT_COLUMNS, EXTRACT_SCHEMA, LABELED, UNLABELED

# Bureau-style raw header names and the clean names they map to.
RAW_HEADER_NAMES = {
    "SeriousDlqin2yrs": "serious_dlq_2yrs",
    "RevolvingUtilizationOfUnsecuredLines": "revolving_utilization",
    "age": "age",
    "NumberOfTime30-59DaysPastDueNotWorse": "times_30_59_days_late",
    "DebtRatio": "debt_ratio",
    "MonthlyIncome": "monthly_income",
    "NumberOfOpenCreditLinesAndLoans": "num_open_credit_lines",
    "NumberOfTimes90DaysLate": "times_90_days_late",
    "NumberRealEstateLoansOrLines": "num_real_estate_loans",
    "NumberOfTime60-89DaysPastDueNotWorse": "times_60_89_days_late",
    "NumberOfDependents": "num_dependents",
}
# Header names an unnamed or index id column may carry.
ID_HEADER_NAMES = ("Id", "index", "Unnamed: 0", "_c0", "")
# Cell texts that mean "missing" in delivered CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def normalize_column_name(name: str) -> str:
    """Map a delivered header to its clean name.

    Known headers follow the rename map; id-like headers become ``id``;
    anything else is lower-cased with ``-`` turned into ``_``.
    """
    if name in ID_HEADER_NAMES:
        return "id"
    if name in RAW_HEADER_NAMES:
        return RAW_HEADER_NAMES[name]
    return re.sub("-", "_", name.strip()).lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of a delivered extract to its clean name."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def conform_extract(df: DataFrame) -> DataFrame:
    """Cast to the declared extract schema and turn NaN into NULL.

    Missing columns (the label of an unlabeled extract) become NULL.
    """
    present = set(df.columns)
    cols = []
    for field in EXTRACT_SCHEMA.fields:
        c = F.col(field.name) if field.name in present else F.lit(None)
        c = c.cast(field.dataType)
        if field.name in DOUBLE_EXTRACT_COLUMNS:
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet extract with the declared schema (no inference)."""
    return conform_extract(spark.read.schema(EXTRACT_SCHEMA).parquet(path))


def _number(cell: Column, name: str, kind: DataType) -> Column:
    """The cell as a number of type ``kind``; raises an error for a text that is none."""
    value = cell.try_cast("double")
    if isinstance(kind, IntegralType):
        exact = cell.try_cast(kind)  # keeps the digits of long ids
        value = F.coalesce(exact, F.when(value == F.floor(value), value).try_cast(kind))
    malformed = F.raise_error(F.concat(F.lit(f"malformed number in {name}: "), cell)).cast(kind)
    return F.when(cell.isNotNull() & value.isNull(), malformed).otherwise(value.cast(kind))


def _delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """The cells of all files below ``path`` as text, each file read by its own header."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        header = spark.read.option("header", True).csv(file).columns
        by_header.setdefault(tuple(header), []).append(file)
    parts = []
    for files in by_header.values():
        # without pruning, every record is compared with the header, whichever columns are used
        reader = spark.read.option("header", True).option("mode", "FAILFAST").option("columnPruning", False)
        parts.append(normalize_columns(reader.csv(files)))
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one headered CSV extract as delivered, in one file or several.

    Files may have their columns in different orders.  A record with more or
    fewer cells than its header fails the job.

    Every cell is read as text, the missing-value tokens become NULL, the
    headers are normalised, and the values are cast to the declared types.
    Whole numbers may be written with a decimal point (``45.0``), as exports
    do for columns with gaps.  Any other malformed number fails the job with
    its column and text rather than being lost.
    """
    raw = _delivered_files(spark, path)
    cleaned = []
    for c in raw.columns:
        col = F.col(f"`{c}`")
        cleaned.append(F.when(F.trim(col).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.trim(col)).alias(c))
    raw = raw.select(*cleaned)
    typed = []
    present = set(raw.columns)
    for field in EXTRACT_SCHEMA.fields:
        if field.name in present:
            typed.append(_number(F.col(field.name), field.name, field.dataType).alias(field.name))
        else:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
    return conform_extract(raw.select(*typed))


def combine_sources(labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Stack the two extracts, tagged ``train`` and ``test``; no deduplication."""
    cols = list(EXTRACT_COLUMNS)
    a = labeled.select(*cols).withColumn("source_flag", F.lit(LABELED))
    b = unlabeled.select(*cols).withColumn("source_flag", F.lit(UNLABELED))
    return a.unionByName(b)


def read_combined(spark: SparkSession, labeled_path: str, unlabeled_path: str) -> DataFrame:
    """Both Parquet extracts, typed and stacked (the raw population R)."""
    return combine_sources(read_extract(spark, labeled_path), read_extract(spark, unlabeled_path))


__all__ = [
    "RAW_HEADER_NAMES", "normalize_column_name", "normalize_columns", "conform_extract",
    "read_extract", "read_raw_csv", "combine_sources", "read_combined",
]
