"""The fixed fifth of all documents that no model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth that is kept for measuring; a null id counts as held out."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, most: int, by: str) -> DataFrame:
    """About ``most`` rows for each value of ``by`` at most, chosen by the hash of ``doc_id``."""
    sizes = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    # 53 bits of the hash as a number from 0 to 1.
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / F.lit(float(2**53))
    share = F.lit(1.0)
    for value, size in sizes.items():
        if size > most:
            share = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(most / size)).otherwise(share)
    return rows.where(place < share)
