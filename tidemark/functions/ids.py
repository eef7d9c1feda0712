"""Seeded, partition-independent randomness and surrogate identifiers.

Every random draw is a hash of (seed, purpose, row key), so it is the same however the rows
are split into partitions or ordered, and recomputing a lost partition gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def seeded_bits(seed: int, purpose: str, *key: Column) -> Column:
    """53 uniformly distributed bits (a non-negative long) for each row key."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *key).bitwiseAND(F.lit(_MASK_53))


def seeded_uniform(seed: int, purpose: str, *key: Column) -> Column:
    """A uniform double in [0, 1) for each row key."""
    return seeded_bits(seed, purpose, *key) / F.lit(float(1 << 53))


def seeded_below(bound: Column, seed: int, purpose: str, *key: Column) -> Column:
    """A uniform integer in [0, bound) for a positive integral bound column, computed exactly.

    (bits * bound) / 2^53 in decimal(38,0) arithmetic: bound may be as large as 10^19.
    """
    bits = seeded_bits(seed, purpose, *key).cast("decimal(38,0)")
    scaled = bits * bound.cast("decimal(38,0)")
    return F.floor(scaled / F.lit(1 << 53).cast("decimal(38,0)")).cast("decimal(38,0)")


def _hex_digest(seed: int, purpose: str, *key: Column) -> Column:
    parts = [F.lit(str(int(seed))), F.lit(purpose)] + [k.cast("string") for k in key]
    return F.md5(F.concat_ws("\u0001", *parts))


def _variant_digit(hex_digit: Column) -> Column:
    # The RFC 9562 variant: the top two bits of this digit are 10, i.e. one of 8, 9, a, b.
    return F.substring(F.lit("89ab"), (F.conv(hex_digit, 16, 10).cast("int") % 4) + 1, 1)


def uuid_v7(ts: Column, seed: int, *key: Column) -> Column:
    """Version 7 UUID text: 48-bit Unix milliseconds of ``ts``, then seeded random bits."""
    h = _hex_digest(seed, "uuid7", *key)
    millis = F.lpad(F.lower(F.hex(F.unix_millis(ts))), 12, "0")
    return F.concat_ws(
        "-",
        F.substring(millis, 1, 8),
        F.substring(millis, 9, 4),
        F.concat(F.lit("7"), F.substring(h, 1, 3)),
        F.concat(_variant_digit(F.substring(h, 4, 1)), F.substring(h, 5, 3)),
        F.substring(h, 8, 12),
    )


def uuid_v4(seed: int, *key: Column) -> Column:
    """Version 4 UUID text from 122 seeded random bits."""
    h = _hex_digest(seed, "uuid4", *key)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(_variant_digit(F.substring(h, 17, 1)), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
