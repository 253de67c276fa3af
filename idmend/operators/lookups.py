"""Preparing one side of a join: one row per key, and only the rows that can find a partner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def per_key(df: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """``df`` aggregated to one row for each value of ``keys``, ready to be joined on them.

    Adaptive execution spreads a skewed key over several tasks only if both sides of the join come
    straight from a shuffle. A plain aggregate would already be dealt by ``keys`` and skip that
    shuffle, so the groups here are dealt by a bit of the keys' hash as well. Only the reduced rows move twice.
    """
    return df.groupBy(*keys, (F.xxhash64(*keys) % 2).alias("_dealt")).agg(*values).drop("_dealt")


#: Bits of a filter for each row it is made of, the bits of one of its pieces, and the most bits (32 MB) it may have.
_BITS_PER_ROW, _PIECE, _MOST_BITS = 8, 1 << 15, 1 << 28


def sharing_keys(df: DataFrame, keys: Sequence[str], others: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``keys`` can be among those of ``others``, for a join with ``others`` that follows.

    No row with a partner is missing; about one in ten of the rest comes along. The keys of ``others`` set bits
    of a small broadcast filter, so rows without a partner are dropped, or with ``left_anti`` kept, before any
    shuffle. ``others`` is read twice, so it should be a written table. A filter at its full size lets more rows pass.
    """
    pieces = -(-min(_BITS_PER_ROW * others.count(), _MOST_BITS) // _PIECE) or 1
    bit = F.pmod(F.xxhash64(*keys), F.lit(pieces * _PIECE))
    place = bit % _PIECE
    bits = others.groupBy(F.floor(bit / _PIECE).alias("_piece")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (place % 8).cast("int")) == 1
    return df.join(F.broadcast(bits), (F.floor(bit / _PIECE) == F.col("_piece")) & found, how)
