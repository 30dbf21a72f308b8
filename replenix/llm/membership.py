"""A quick first test of whether rows can be among some wanted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, and of each of its pieces. All pieces together take 4 MB, however many keys are wanted.
BITS, PIECE = 1 << 25, 1 << 15


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be in `wanted`: all that are, and few others while BITS exceeds the number of keys.

    Every wanted key sets one bit, and rows whose bit isn't set are left out
    where they are read. An exact join with `wanted` then moves only the rest.
    A null key is in nothing.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    bits = wanted.filter(F.col(key).isNotNull()).select(bit.alias("bit"))
    pieces = bits.groupBy((F.col("bit") / PIECE).cast("int").alias("piece_")).agg(
        F.bitmap_construct_agg(F.col("bit") % PIECE).alias("bits_"))
    place = bit % PIECE
    byte = F.conv(F.hex(F.substring("bits_", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = (byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int"))) != 0
    joined = rows.filter(F.col(key).isNotNull()).join(F.broadcast(pieces), (bit / PIECE).cast("int") == F.col("piece_"))
    return joined.filter(is_set).select(rows.columns)
