"""Select a bounded number of rows for a model.

A plain ``orderBy`` with ``limit`` would make every task send that many rows to a single partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2, pmod

# Number of log-scale histogram buckets per doubling of the count.
STEPS_PER_OCTAVE = 64


def select_most_frequent(counts_df: DataFrame, max_rows: int) -> DataFrame:
    """Select up to ``max_rows`` rows with the highest ``uses``, dropping near ties at the cutoff.

    ``counts_df`` is read twice, so it should be staged.
    """
    bucket_col = floor(log2("uses") * STEPS_PER_OCTAVE)
    histogram = sorted(counts_df.groupBy(bucket_col).count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (bucket for (bucket, _), total in zip(histogram, totals) if total > max_rows),
        -1,
    )
    return counts_df.where(bucket_col > cutoff)


def sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows (never more) by ``hash_col``, keeping all rows if they fit."""
    bucket_col = pmod(hash_col, lit(max(df.count(), 1)))
    return df.where(bucket_col < max_rows).orderBy(bucket_col, hash_col).limit(max_rows)
