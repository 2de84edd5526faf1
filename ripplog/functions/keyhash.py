"""The producer's default key partitioner as a native Spark expression.

Kafka assigns a keyed record to ``(murmur2(utf8(key)) & 0x7fffffff) % n``.
murmur2 here is the 32-bit MurmurHash2 with the constants below, reading the
key's bytes as little-endian 4-byte words. Spark's own ``hash()`` is a
different function, so the hash is spelled out with SQL higher-order
functions. Arithmetic is on unsigned 32-bit values held in bigint and masked
after every multiply, which can never overflow (2^32 * 0x5bd1e995 < 2^63).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 constants used by the producer's default partitioner.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24
_MASK32 = 0xFFFFFFFF


def _mul(x: Column) -> Column:
    return (x * F.lit(MURMUR2_M)).bitwiseAND(F.lit(_MASK32))


def key_hex(key: Column) -> Column:
    """The UTF-8 bytes of ``key`` as hex text, two digits per byte."""
    return F.hex(F.encode(key, "UTF-8"))


def murmur2(key: Column, hex_digits: Column | None = None) -> Column:
    """Unsigned 32-bit murmur2 of the UTF-8 bytes of ``key`` (bigint); null for a null key.

    The whole hash is one ``aggregate`` call: the word loop folds the words and the
    finish step mixes in the tail bytes and scrambles, so no part is evaluated twice
    (expressions holding lambdas are not shared between references). Pass the
    key's ``key_hex`` as a column of its own (see ``with_key_partition``) so the
    lambdas read it instead of re-encoding the key for every byte.
    """
    data = key_hex(key) if hex_digits is None else hex_digits
    n = (F.length(data) / 2).cast("int")

    def byte(i):
        return F.conv(F.substr(data, i * 2 + 1, F.lit(2)), 16, 10).cast("bigint")

    nwords = F.floor(n / 4).cast("int")
    word_idx = F.when(nwords > 0, F.sequence(F.lit(0), nwords - 1)).otherwise(F.array().cast("array<int>"))

    def mixed_word(i):
        b = i * 4
        k = (byte(b).bitwiseOR(F.shiftleft(byte(b + 1), 8))
             .bitwiseOR(F.shiftleft(byte(b + 2), 16)).bitwiseOR(F.shiftleft(byte(b + 3), 24)))
        k = _mul(k)
        return _mul(k.bitwiseXOR(F.shiftright(k, MURMUR2_R)))

    tail = n % 4
    base = n - tail
    # Tail bytes (up to three) XORed in before the last multiply; zero where absent.
    tail_bits = (F.when(tail >= 3, F.shiftleft(byte(base + 2), 16)).otherwise(F.lit(0))
                 .bitwiseXOR(F.when(tail >= 2, F.shiftleft(byte(base + 1), 8)).otherwise(F.lit(0)))
                 .bitwiseXOR(F.when(tail >= 1, byte(base)).otherwise(F.lit(0))))
    tail_mul = F.when(tail >= 1, F.lit(MURMUR2_M)).otherwise(F.lit(1))

    def finish(h):
        h = (h.bitwiseXOR(tail_bits) * tail_mul).bitwiseAND(F.lit(_MASK32))
        h = _mul(h.bitwiseXOR(F.shiftright(h, 13)))
        return h.bitwiseXOR(F.shiftright(h, 15))

    h0 = F.lit(MURMUR2_SEED).bitwiseXOR(n.cast("bigint"))
    words = F.transform(word_idx, mixed_word)
    h = F.aggregate(words, h0, lambda acc, k: _mul(acc).bitwiseXOR(k), finish)
    return F.when(key.isNotNull(), h)


def key_partition(key: Column, partitions, hex_digits: Column | None = None) -> Column:
    """The partition the default partitioner picks for ``key`` among ``partitions``."""
    n = partitions if isinstance(partitions, Column) else F.lit(partitions)
    return F.pmod(murmur2(key, hex_digits).bitwiseAND(F.lit(0x7FFFFFFF)), n.cast("bigint")).cast("int")


def with_key_partition(df, key: str, partitions, name: str):
    """Add ``name``: the default partitioner's choice for column ``key`` (hex encoded once per row)."""
    staged = df.withColumn("_key_hex", key_hex(F.col(key)))
    return staged.withColumn(name, key_partition(F.col(key), partitions, F.col("_key_hex"))).drop("_key_hex")
