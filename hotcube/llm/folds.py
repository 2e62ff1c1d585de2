"""Holding out documents from learning, and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def share_of(column: Column) -> Column:
    """A number from 0 to 1 that depends on the column's value only, evenly spread over values."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """All rows, or about ``most`` of them, chosen by a hash of ``key``."""
    n = rows.count()
    return rows if n <= most else rows.filter(share_of(key) < most / n)
