"""A keyed permutation of an integer range, as a column expression.

Each round of a Feistel network XORs a keyed hash of one half of a number into the other half and
swaps the two (Luby and Rackoff, 1988). Every round is invertible regardless of the hash function,
so the mapping is collision-free.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block sizes this small need more rounds than the four of the textbook construction.
ROUNDS = 10
MAX_BITS = 60


def permute(number: Column, bits: int, secret: str) -> Column:
    """Apply the keyed permutation to a number below ``2 ** bits``. ``bits`` must be even."""
    return _apply_feistel_rounds(number, bits, secret, range(ROUNDS))


def unpermute(permuted: Column, bits: int, secret: str) -> Column:
    """Invert ``permute`` to recover the original number."""
    return _apply_feistel_rounds(permuted, bits, secret, range(ROUNDS)[::-1])


def _apply_feistel_rounds(
    number: Column, bits: int, secret: str, rounds: range
) -> Column:
    """Apply the rounds as a fold, since unrolling would double the expression size each round."""
    if bits % 2 or not 2 <= bits <= MAX_BITS:
        raise ValueError(
            f"a permuted range needs an even number of bits, at most {MAX_BITS}"
        )
    half_bits = bits // 2
    mask = (1 << half_bits) - 1

    def make_state(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    def apply_round(state: Column, round_index: Column) -> Column:
        hash_input = F.concat_ws(
            "|",
            round_index.cast("string"),
            state["right"].cast("string"),
            F.lit(secret),
        )
        round_hash = (
            F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10)
            .cast("long")
            .bitwiseAND(mask)
        )
        return make_state(state["right"], state["left"].bitwiseXOR(round_hash))

    def swap_and_combine(state: Column) -> Column:
        return F.shiftleft(state["right"], half_bits) + state["left"]

    number = number.cast("long")
    initial_state = make_state(F.shiftright(number, half_bits), number.bitwiseAND(mask))
    return F.aggregate(
        F.lit(list(rounds)), initial_state, apply_round, swap_and_combine
    )
