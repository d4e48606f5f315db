"""Java's ``String.hashCode`` as a native Spark expression.

``h = 31 * h + u`` over the UTF-16 code units ``u`` of the string, starting
from 0 and wrapping as a signed 32-bit integer. The units come from the
UTF-16BE bytes, four hex digits each; the fold keeps ``h`` modulo 2^32 in a
64-bit value so the arithmetic never overflows, then maps it to signed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 32


def java_string_hash(s: Column) -> Column:
    hexs = F.hex(F.encode(s, "UTF-16BE"))
    n_units = (F.length(hexs) / 4).cast("int")
    units = F.transform(
        F.array_repeat(F.lit(0), n_units),
        lambda _, i: F.conv(hexs.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
    )
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * 31 + u, F.lit(_MOD)),
    )
    return F.when(folded >= (1 << 31), folded - _MOD).otherwise(folded).cast("int")
