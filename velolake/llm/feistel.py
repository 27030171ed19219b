"""A keyed permutation of numbers of any shape, written in built-in expressions.

A number is an array of *places*, each a `digit` below its own `radix`. Rounds take turns between
the even and the odd places: one half is hashed with the key, and the other is shifted by that hash.
A round can be undone from its result, so the whole is a permutation. This is the alternating
Feistel network of Bellare et al., "Format-Preserving Encryption" (2009), in mixed radix.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, computing the value once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def place(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def permute(places: Column, key: Column, inverse: bool = False) -> Column:
    """The digits of the number that the `key` maps these places to, or with `inverse` from."""

    def one_round(digits: Column, turn: Column) -> Column:
        resting = F.filter(digits, lambda _, at: (at + turn) % 2 == 0).cast(
            "array<string>"
        )
        digest = sha2(concat_ws(":", key, turn, size(digits), resting), 256)

        def shifted(seed: Column, digit: Column, at: Column) -> Column:
            radix = places[at]["radix"]
            shift = pmod(xxhash64(seed, at), radix) * ((at + turn) % 2)
            return pmod(digit - shift if inverse else digit + shift, radix).cast("int")

        return let(
            digest, lambda seed: transform(digits, lambda x, at: shifted(seed, x, at))
        )

    turns = sorted(range(ROUNDS), reverse=inverse)
    return aggregate(lit(turns), places["digit"].cast("array<int>"), one_round)
