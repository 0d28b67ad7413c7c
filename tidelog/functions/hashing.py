"""Key hashes used by message clients to choose a partition."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .bytes import byte_array

_M = 0x5BD1E995          # murmur2 multiplier
_SEED = 0x9747B28C       # seed of the Java client's default partitioner
_MASK32 = 0xFFFFFFFF


def crc32_partition(key: Column, partitions: Column | int) -> Column:
    """Partition a CRC32-hashing client picks: crc32(key bytes) mod partitions
    (IEEE CRC32 as an unsigned 32-bit value). Null keys give null."""
    n = partitions if isinstance(partitions, Column) else F.lit(partitions)
    return F.pmod(F.crc32(key), n.cast("long")).cast("int")


def _mul32(a: Column) -> Column:
    # Both factors are below 2**32, so the product fits in a signed long.
    return (a * F.lit(_M)).bitwiseAND(F.lit(_MASK32))


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of the key bytes, as an unsigned value in a long.

    Every intermediate is kept as an unsigned 32-bit value inside a 64-bit
    long, so ANSI overflow checks never fire.
    """
    return F.when(key.isNotNull(), _let(byte_array(key), _murmur2_of_bytes))


def _let(value: Column, fn) -> Column:
    """Bind an expression once for use several times inside `fn`."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _murmur2_of_bytes(b: Column) -> Column:
    n = F.size(b)
    n4 = (n / 4).cast("int")
    h0 = F.lit(_SEED).bitwiseXOR(n.cast("long"))

    def word(i):
        return (b[i * 4].cast("long")
                + F.shiftleft(b[i * 4 + 1].cast("long"), 8)
                + F.shiftleft(b[i * 4 + 2].cast("long"), 16)
                + F.shiftleft(b[i * 4 + 3].cast("long"), 24))

    def step(h, i):
        k = _mul32(word(i))
        k = k.bitwiseXOR(F.shiftright(k, 24))
        k = _mul32(k)
        return _mul32(h).bitwiseXOR(k)

    body = F.aggregate(
        F.when(n4 > 0, F.sequence(F.lit(0), n4 - 1)).otherwise(F.array().cast("array<int>")),
        h0, step)
    tail_at = n4 * 4
    rem = n % 4
    t2 = F.when(rem >= 3, F.shiftleft(b[tail_at + 2].cast("long"), 16)).otherwise(F.lit(0))
    t1 = F.when(rem >= 2, F.shiftleft(b[tail_at + 1].cast("long"), 8)).otherwise(F.lit(0))
    t0 = F.when(rem >= 1, b[tail_at].cast("long")).otherwise(F.lit(0))
    mixed = _let(body, lambda h: F.when(rem > 0, _mul32(h.bitwiseXOR(t2).bitwiseXOR(t1).bitwiseXOR(t0)))
                 .otherwise(h))
    return _let(_let(mixed, lambda h: _mul32(h.bitwiseXOR(F.shiftright(h, 13)))),
                lambda h: h.bitwiseXOR(F.shiftright(h, 15)))


def murmur2_partition(key: Column, partitions: Column | int) -> Column:
    """Partition the Java client's default partitioner picks for a keyed record:
    (murmur2(key) & 0x7fffffff) mod partitions."""
    n = partitions if isinstance(partitions, Column) else F.lit(partitions)
    return F.pmod(murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)), n.cast("long")).cast("int")
