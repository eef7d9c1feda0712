"""Account number and money draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.ids import seeded_below

# Account numbers are '20208', a 12-digit number, then '001'.
ACCOUNT_PREFIX = "20208"
ACCOUNT_SUFFIX = "001"
ACCOUNT_NUMBER_LOW = 100_000_000_000
ACCOUNT_NUMBER_SPAN = 900_000_000_000


def format_account_number(n: Column) -> Column:
    """20 characters: the prefix, the 12 digits of n, the suffix."""
    return F.concat(F.lit(ACCOUNT_PREFIX), F.lpad(n.cast("string"), 12, "0"), F.lit(ACCOUNT_SUFFIX))


def account_number_from_id(k: Column) -> Column:
    """Map a non-negative integer key one-to-one into the 12-digit range (distinct below the span)."""
    return F.lit(ACCOUNT_NUMBER_LOW) + F.pmod(k.cast("long"), F.lit(ACCOUNT_NUMBER_SPAN))


def bounded_random_amount(upper: Column, seed: int, *key: Column, scale: int = 4) -> Column:
    """Uniform money in [0, upper] in steps of 10^-scale; non-positive or null bounds give 0.

    Drawn as an exact integer count of minor units, so no double rounding enters.
    """
    unit = 10**scale
    units = F.floor(upper.cast("decimal(38,4)") * F.lit(unit)).cast("decimal(38,0)")
    draw = seeded_below(units + F.lit(1), seed, "amount", *key)
    amount = (draw / F.lit(unit)).cast("decimal(19,4)")
    return F.when(upper.isNull() | (upper <= 0), F.lit(0).cast("decimal(19,4)")).otherwise(amount)


def random_amount_between(low: float, high: float, seed: int, *key: Column, scale: int = 2) -> Column:
    """Uniform money in [low, high] in steps of 10^-scale."""
    unit = 10**scale
    span = int(round((high - low) * unit)) + 1
    draw = seeded_below(F.lit(span), seed, "between", *key)
    return ((draw + F.lit(int(round(low * unit)))) / F.lit(unit)).cast("decimal(19,4)")
