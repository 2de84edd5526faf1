"""Standard base-32 geohash as a native Spark expression (no per-row Python)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Magic masks that spread the low 32 bits of a number onto the even bit positions.
_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
           (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _cell_index(v: Column, low: float, span: float, bits: int) -> Column:
    """Index of the half-open cell of ``v`` after ``bits`` halvings of [low, low + span].

    Equals repeated bisection exactly: the estimate from one division is
    corrected against the cell edges, which are exact in double precision.
    A value on an edge belongs to the upper cell; the top end falls in the last cell.
    """
    n = 2 ** bits
    est = F.floor((v - F.lit(low)) / F.lit(span) * F.lit(float(n)))

    def edge(i):
        return F.lit(low) + i * F.lit(span / n)

    fixed = (est - F.when(v < edge(est), 1).otherwise(0)
             + F.when(v >= edge(est + 1), 1).otherwise(0))
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(n - 1)).cast("bigint")


def _spread(x: Column) -> Column:
    for shift, mask in _SPREAD:
        x = F.shiftleft(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


def geohash(lat: Column, lon: Column, precision: int = 7) -> Column:
    """The ``precision``-character geohash of (lat, lon); bits alternate starting with longitude."""
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _cell_index(lon, -180.0, 360.0, lon_bits)
    y = _cell_index(lat, -90.0, 180.0, lat_bits)
    # The first (most significant) bit is longitude's: with an odd bit total longitude
    # bit i lands at position 2i, with an even total at 2i + 1.
    if total % 2 == 1:
        z = _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))
    else:
        z = F.shiftleft(_spread(x), 1).bitwiseOR(_spread(y))
    chars = [F.substr(F.lit(GEOHASH_ALPHABET),
                      (F.shiftright(z, 5 * (precision - 1 - k)).bitwiseAND(F.lit(31)) + 1).cast("int"), F.lit(1))
             for k in range(precision)]
    return F.concat(*chars)


def with_geohash(df, lat: str, lon: str, name: str, precision: int = 7):
    """Add ``name``: the geohash of columns ``lat``/``lon``, computed in staged projections.

    Each stage is its own column, so the cell indices and the bit-spreading steps
    are computed once per row (a single nested expression would repeat them).
    """
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    d = (df.withColumn("_gx", _cell_index(F.col(lon), -180.0, 360.0, lon_bits))
         .withColumn("_gy", _cell_index(F.col(lat), -90.0, 180.0, lat_bits)))
    for shift, mask in _SPREAD:
        d = (d.withColumn("_gx", F.shiftleft(F.col("_gx"), shift).bitwiseOR(F.col("_gx")).bitwiseAND(F.lit(mask)))
             .withColumn("_gy", F.shiftleft(F.col("_gy"), shift).bitwiseOR(F.col("_gy")).bitwiseAND(F.lit(mask))))
    if total % 2 == 1:
        d = d.withColumn("_gz", F.col("_gx").bitwiseOR(F.shiftleft(F.col("_gy"), 1)))
    else:
        d = d.withColumn("_gz", F.shiftleft(F.col("_gx"), 1).bitwiseOR(F.col("_gy")))
    chars = [F.substr(F.lit(GEOHASH_ALPHABET),
                      (F.shiftright(F.col("_gz"), 5 * (precision - 1 - k)).bitwiseAND(F.lit(31)) + 1).cast("int"), F.lit(1))
             for k in range(precision)]
    return d.withColumn(name, F.concat(*chars)).drop("_gx", "_gy", "_gz")
