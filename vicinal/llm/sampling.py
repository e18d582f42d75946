"""Size-limited samples for fitting a model or an index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(df: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Deterministically sample the ``size`` rows with the smallest hash of ``hash_cols``.

    A hash threshold first filters the input to slightly more than ``size`` rows. Without it,
    every partition would send its own top ``size`` rows to a single task.
    """
    row_hash = xxhash64(*hash_cols)
    fraction = (1.1 * size + 200) / max(1, df.count())
    return (
        df.where(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash, *hash_cols)
        .limit(size)
    )
