"""Hashing for comparing strings without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(column: str) -> Column:
    """Hash a string column with SHA-256, so each value takes 32 bytes to shuffle or store."""
    return F.unhex(F.sha2(column, 256)).alias("digest")
