"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path
from ..session import ensure_checkpoint_dir

BROADCAST_IDS = 1_000_000  # ids are 8 bytes each, so a broadcast list stays in the tens of megabytes


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Used for narrow tables that several later steps read: they are neither
    recomputed nor lost with an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``, which must be cheap to read twice.

    A list of at most ``BROADCAST_IDS`` ids is broadcast, so the texts stay
    where they are; a longer one is joined by a shuffle.
    """
    gone = dropped.select(F.col(id_col).alias("_gone")).distinct()
    if dropped.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
