"""Decoding of 32-byte words returned by contract reads.

A uint256 does not fit a long or a Decimal(38, 0), so the word is folded from
four 64-bit limbs into a double (Horner's rule); ``conv`` reads a 16-digit limb as
an unsigned 64-bit number. The hex text is kept beside the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_DIGITS = 64
LIMB_DIGITS = 16
LIMB_BASE = 18446744073709551616.0  # 2**64


def _start(word: Column | int) -> Column:
    """Where word ``word`` (1-based) starts after the '0x' prefix."""
    return F.lit(3) + ((word if isinstance(word, Column) else F.lit(word)) - F.lit(1)) * F.lit(WORD_DIGITS)


def word_digits(hex_col: Column, word: Column | int) -> Column:
    """The 64 hex digits of word ``word`` (1-based) after the '0x' prefix, else null."""
    digits = hex_col.substr(_start(word), F.lit(WORD_DIGITS))
    return F.when(F.length(digits) == WORD_DIGITS, digits)


def uint_at(hex_col: Column, start: Column) -> Column:
    """Unsigned integer of the 64 hex digits from ``start`` on as a double, folded limb by limb.

    Most words have leading limbs of zeros, which need no parsing. Limbs are cut from the whole text, as a longer expression for the
    word would be repeated in each of them.
    """
    value = F.lit(0.0)
    for skipped in range(0, WORD_DIGITS, LIMB_DIGITS):
        limb = hex_col.substr(start + F.lit(skipped), F.lit(LIMB_DIGITS))
        number = F.when(limb == "0" * LIMB_DIGITS, F.lit(0.0)).otherwise(F.conv(limb, 16, 10).cast("double"))
        value = value * F.lit(LIMB_BASE) + number
    return value


def uint_from_digits(digits: Column) -> Column:
    """Unsigned integer of 64 hex digits as a double."""
    return uint_at(digits, F.lit(1))


def has_data(hex_col: Column) -> Column:
    """A read returned data: not null and not the bare '0x'."""
    return hex_col.isNotNull() & (F.lower(F.trim(hex_col)) != F.lit("0x"))


def word_value(hex_col: Column, word: Column | int) -> Column:
    """Value of a chosen word, null when the read carried no data."""
    return F.when(has_data(hex_col) & word_digits(hex_col, word).isNotNull(), uint_at(hex_col, _start(word)))


def word_address(hex_col: Column, word: Column | int) -> Column:
    """The address held by a chosen word: its last 40 hex digits, lower-cased."""
    return F.concat(F.lit("0x"), F.lower(F.right(word_digits(hex_col, word), F.lit(40))))
