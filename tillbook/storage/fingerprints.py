"""Content fingerprints for detecting changes to the inputs of a stored result."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(*tables: DataFrame) -> str:
    """Hash the tables' rows, independent of row order and file layout. Scans each table once."""

    def compute_checksum(table_index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = [
            expr for name in df.columns for expr in (df[name], df[name].isNull())
        ]
        row_hash = F.xxhash64(*hash_inputs).cast("decimal(28)")
        return df.agg(F.lit(table_index), F.count("*"), F.sum(row_hash))

    checksums = reduce(
        DataFrame.union, map(compute_checksum, range(len(tables)), tables)
    ).collect()
    return hashlib.sha256(repr(sorted(map(tuple, checksums))).encode()).hexdigest()
