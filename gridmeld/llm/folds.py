"""Deterministic train and held-out folds by document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int = 1) -> Column:
    """True where CRC-32 of the id's text falls into ``fold`` of ``folds``; false for null ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
