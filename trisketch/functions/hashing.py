"""Hash expressions shared by the colouring, bucketing and sketch operators.

All of them are plain Spark expressions, so they run inside whole-stage code
generation and give the same value for a key on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prime modulus of the affine hash family h(x; a, b, m) = ((a*x + b) mod p) mod m.
PRIME = 8191


def as_column(value) -> Column:
    """A column as is, or a literal for a plain value."""
    return value if isinstance(value, Column) else F.lit(value)


def affine_hash(x, a, b, m, p: int = PRIME) -> Column:
    """((a*x + b) mod p) mod m with non-negative remainders, as INT.

    ``x`` is reduced mod p first, so the product stays far below 2**63 for any
    64-bit id and negative ids get the mathematical remainder.
    """
    prime = F.lit(p).cast("long")
    reduced = F.pmod(as_column(x).cast("long"), prime)
    inner = F.pmod(as_column(a).cast("long") * reduced + as_column(b).cast("long"), prime)
    return F.pmod(inner, as_column(m).cast("long")).cast("int")


def sign_hash(x, ga, gb, p: int = PRIME) -> Column:
    """+1 when h(x; ga, gb, 2) is 0, else -1."""
    return (F.lit(1) - F.lit(2) * affine_hash(x, ga, gb, 2, p)).cast("int")


def seeded_uniform(seed, parts: list, m) -> Column:
    """A fixed pseudo-random value in 0..m-1 for the key ``seed:part1:part2...``.

    The first 32 bits of the key's MD5 digest, mod m. Depends only on the seed and
    the parts, never on row order or partitioning, and behaves as an independent
    uniform draw per key.
    """
    key = F.concat_ws(":", as_column(seed).cast("string"), *[as_column(p).cast("string") for p in parts])
    word = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(word, as_column(m).cast("long")).cast("int")
