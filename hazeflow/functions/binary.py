"""Conversions for the big-endian numbers and UTF-8 text in log record keys and values.

Spark has no cast between a double and its bit pattern. Scaling by a power of two is exact, so the
conversions are implemented arithmetically, which keeps them inside whole-stage code generation.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BYTES = 8

# Bit layout of an IEEE 754 double.
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023
_MIN_EXPONENT = -1022
_SIGN_BIT = -(1 << 63)
_INFINITY_BITS = 0x7FF0000000000000
_NAN_BITS = 0x7FF8000000000000


def bytes_to_text(data: Column) -> Column:
    """Decode ``data`` as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_word_sized(data: Column) -> Column:
    """Check whether ``data`` is eight bytes, the size of a long or double; null for null input."""
    return F.length(data) == WORD_BYTES


def bytes_to_long(data: Column) -> Column:
    """Decode eight big-endian bytes as a signed long; return null for any other length."""
    return F.conv(F.hex(F.when(is_word_sized(data), data)), 16, -10).cast("bigint")


def long_to_bytes(value: Column) -> Column:
    """Encode a signed long as eight big-endian bytes."""
    return F.unhex(F.lpad(F.hex(value), 2 * WORD_BYTES, "0"))


def bytes_to_double(data: Column) -> Column:
    """Decode eight big-endian bytes as an IEEE 754 double; return null for any other length."""
    bits = bytes_to_long(data)
    exponent = F.shiftright(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND((1 << _FRACTION_BITS) - 1)
    significand = (
        F.when(exponent == 0, fraction)
        .when((exponent == _EXPONENT_MASK) & (fraction != 0), math.nan)
        .otherwise(fraction + (1 << _FRACTION_BITS))
    )
    # Infinities need no special case: the maximum exponent overflows the product to infinity.
    scale = F.pow(2.0, F.greatest(exponent, F.lit(1)) - _EXPONENT_BIAS - _FRACTION_BITS)
    return F.when(bits < 0, -1.0).otherwise(1.0) * significand * scale


def double_to_bytes(value: Column) -> Column:
    """Encode a double as eight big-endian IEEE 754 bytes, using the canonical NaN bit pattern."""
    magnitude = F.abs(value)
    # log2 is inexact, so round to the nearest exponent and decrement it if it is too large.
    nearest_exponent = F.rint(F.log2(magnitude))
    exponent = F.greatest(
        nearest_exponent.cast("bigint")
        - (F.pow(2.0, nearest_exponent) > magnitude).cast("bigint"),
        F.lit(_MIN_EXPONENT),
    )
    significand = (magnitude / F.pow(2.0, exponent - _FRACTION_BITS)).cast("bigint")
    # The significand's leading bit carries into the exponent field, adding the last 1 of the bias.
    unsigned_bits = (
        F.when(F.isnan(value), _NAN_BITS)
        .when(magnitude == math.inf, _INFINITY_BITS)
        .otherwise(F.shiftleft(exponent - _MIN_EXPONENT, _FRACTION_BITS) + significand)
    )
    is_negative = (value < 0) | ((value == 0) & (F.pow(value, -1.0) < 0))
    return long_to_bytes(
        unsigned_bits.bitwiseOR(F.when(is_negative, _SIGN_BIT).otherwise(0))
    )
