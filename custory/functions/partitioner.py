"""Kafka's default producer partitioner for keyed records, implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The MurmurHash2 multiplier and the seed used by Kafka producers.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C
_UINT32_MODULUS = 1 << 32


def murmur2(text: Column) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of a string's UTF-8 bytes. Return null for null input."""
    num_bytes = F.octet_length(text)

    def multiply(value: Column) -> Column:
        return value * _MULTIPLIER % _UINT32_MODULUS

    def xor_shift(value: Column, shift: int) -> Column:
        return value.bitwiseXOR(F.shiftright(value, shift))

    def mix_block(state: Column, hex_block: Column) -> Column:
        swapped_hex = F.concat(
            *(F.substring(hex_block, pos, 2) for pos in (7, 5, 3, 1))
        )
        word = F.conv(swapped_hex, 16, 10).cast("bigint")
        full_block_state = multiply(state).bitwiseXOR(
            multiply(xor_shift(multiply(word), 24))
        )
        return F.when(F.length(hex_block) == 8, full_block_state).otherwise(
            multiply(state.bitwiseXOR(word))
        )

    hex_blocks = F.regexp_extract_all(F.hex(text), F.lit(".{1,8}"), 0)
    return F.aggregate(
        hex_blocks,
        F.lit(_SEED).bitwiseXOR(num_bytes),
        mix_block,
        lambda state: xor_shift(multiply(xor_shift(state, 13)), 15),
    )


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Return the zero-based partition for a non-null key."""
    return murmur2(key) % (_UINT32_MODULUS // 2) % num_partitions
