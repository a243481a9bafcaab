"""Row hashes and table fingerprints."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from ratelake.session import run_together


def row_hash(columns: list[str], seed: int) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so null indicators are hashed as well."""
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])


def fingerprint(*tables: DataFrame) -> str:
    """Return a short digest of the tables' rows, including duplicates, independent of row order and partitioning."""
    checksum_dfs = [
        table.select(
            [
                F.sum(row_hash(table.columns, seed).cast("decimal(19, 0)"))
                for seed in (0, 1)
            ]
        )
        for table in tables
    ]
    checksums = list(
        map(
            tuple,
            run_together(tables[0].sparkSession, *[df.first for df in checksum_dfs]),
        )
    )
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:24]
