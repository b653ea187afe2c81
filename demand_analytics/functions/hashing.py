"""Seeded hashes that give stable, partitioning-independent row assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_fraction(text: Column) -> Column:
    """The first 8 hex digits of md5(text) as an integer over 16^8, in [0, 1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(16 ** 8)
