"""The default key partitioner of the log: 32-bit MurmurHash2 of the key bytes.

Spark's built-in ``hash`` is Murmur3 and does not match, so the hash is written as a
Spark SQL expression. 32-bit arithmetic is done in longs masked to 32 bits; every
product is below 2**63, so nothing overflows in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 constants as used by the log client's default partitioner.
SEED = 0x9747B28C
M = 0x5BD1E995
R = 24
MASK = 0xFFFFFFFF


def _mul(a: str) -> str:
    """(a * M) mod 2**32 for 0 <= a < 2**32."""
    return f"(({a}) * {M}) & {MASK}"


def _byte(hexcol: str, idx: str) -> str:
    """Unsigned value of byte ``idx`` (0-based) of the key, read from its hex text."""
    return f"cast(conv(substring({hexcol}, 2 * ({idx}) + 1, 2), 16, 10) as bigint)"


def _word(hexcol: str, i: str) -> str:
    """Little-endian 32-bit word ``i`` of the key."""
    b = [_byte(hexcol, f"4 * ({i}) + {j}") for j in range(4)]
    return f"({b[0]} | shiftleft({b[1]}, 8) | shiftleft({b[2]}, 16) | shiftleft({b[3]}, 24))"


def _murmur2_sql(key: str) -> str:
    hx = f"hex({key})"
    n = f"octet_length({key})"
    # k = mix(word): k *= m; k ^= k >>> r; k *= m
    k1 = _mul("k0")
    k2 = f"({k1}) ^ shiftrightunsigned({k1}, {R})"
    k3 = _mul(k2)
    step = (f"(h, i) -> ({_mul('h')}) ^ "
            f"(transform(array({_word(hx, 'i')}), k0 -> {k3})[0])")
    words = f"if({n} >= 4, sequence(0, cast(floor({n} / 4) as int) - 1), cast(array() as array<int>))"
    h0 = f"(cast({SEED} as bigint) ^ cast({n} as bigint)) & {MASK}"
    body = f"aggregate({words}, {h0}, {step})"
    tail_base = f"(cast(floor({n} / 4) as int) * 4)"
    tail = (f"(if({n} % 4 >= 3, shiftleft({_byte(hx, tail_base + ' + 2')}, 16), 0) ^ "
            f"if({n} % 4 >= 2, shiftleft({_byte(hx, tail_base + ' + 1')}, 8), 0) ^ "
            f"if({n} % 4 >= 1, {_byte(hx, tail_base)}, 0))")
    with_tail = f"if({n} % 4 > 0, {_mul(f'({body}) ^ {tail}')}, {body})"
    f1 = f"transform(array({with_tail}), h1 -> h1 ^ shiftrightunsigned(h1, 13))[0]"
    f2 = _mul(f1)
    f3 = f"transform(array({f2}), h3 -> h3 ^ shiftrightunsigned(h3, 15))[0]"
    return f3


def murmur2(key_col: str = "key") -> Column:
    """Unsigned 32-bit MurmurHash2 of a binary column (null for a null key)."""
    return F.expr(_murmur2_sql(f"`{key_col}`"))


def positive_hash(key_col: str = "key") -> Column:
    """murmur2(key) & 0x7fffffff, the value the partitioner takes the modulus of."""
    return F.expr(f"({_murmur2_sql(f'`{key_col}`')}) & {0x7FFFFFFF}")


def partition_for(key_col: str, num_partitions: int, sequence: Column | None = None) -> Column:
    """Partition chosen for a record among ``num_partitions``: the key's hash modulo the
    count, or, for a record without a key, round-robin by ``sequence`` (its send order)."""
    hashed = F.pmod(positive_hash(key_col), F.lit(num_partitions))
    if sequence is None:
        return hashed.cast("int")
    return F.when(F.col(key_col).isNull(), F.pmod(sequence, F.lit(num_partitions))).otherwise(hashed).cast("int")
