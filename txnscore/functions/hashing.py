"""Seeded, partitioning-independent hashes of a key column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_interval(key: str | Column, seed: int = 42, salt: str | None = None) -> Column:
    """A number in [0, 1) that depends only on the key, the seed and the salt.

    It is the first 8 hex digits of MD5 over the UTF-8 text ``"<seed>:<key>"``
    (``"<seed>:<salt>:<key>"`` with a salt) read as an unsigned integer and
    divided by 2^32. The same key gives the same number in every run and under
    every partitioning, so splits and samples built on it repeat exactly.
    """
    k = F.col(key) if isinstance(key, str) else key
    prefix = f"{seed}:" if salt is None else f"{seed}:{salt}:"
    digest = F.md5(F.concat(F.lit(prefix), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(2.0**32)


def bucket(key: str | Column, n: int, seed: int = 42) -> Column:
    """An integer in [0, n) from the 64-bit xxHash of the key with a fixed seed."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(n)).cast("int")
