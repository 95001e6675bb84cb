"""A keyed permutation of sequences of bounded integers, as a column expression.

Implements an alternating Feistel network with symbol-wise addition, as in the FFX family (Bellare,
Rogaway and Spies, 2010). Each round shifts half of the symbols by amounts that SHA-256 derives from
the key and the other half. Every symbol stays below its own radix, so no cycle walking is needed.
"""

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from fitmill.functions.arrays import let

_ROUNDS = 10


def permute(
    symbols: Column, radixes: Column, key: str, tweak: Column, inverse: bool
) -> Column:
    """Apply a format-preserving permutation to `symbols`, each in the range [0, radix).

    `key` and `tweak` select the permutation. Set `inverse` to apply its inverse.
    """
    key_digest = lit(sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_number: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_number) % 2 == 1)
        seed = concat_ws(
            "|", key_digest, tweak, size(state), round_number, fixed_half.cast("string")
        )

        def shift_symbol(prefix: Column, symbol: Column, index: Column) -> Column:
            digest = sha2(concat_ws("|", prefix, index), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = pmod(
                symbol - shift if inverse else symbol + shift, radixes[index]
            ).cast("int")
            return when((index + round_number) % 2 == 0, shifted).otherwise(symbol)

        return let(
            seed,
            lambda prefix: transform(state, lambda x, i: shift_symbol(prefix, x, i)),
        )

    rounds = sequence(lit(1), lit(_ROUNDS))
    initial_state = symbols.cast("array<int>")
    return aggregate(reverse(rounds) if inverse else rounds, initial_state, apply_round)
