"""Key normalisation: addresses, chain names, day-first registry dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed account or contract address: 0x and 40 hex digits.
ADDRESS_PATTERN = r"^0[xX][0-9a-fA-F]{40}$"


def norm_address(col: Column | str) -> Column:
    """Addresses compare case-insensitively; store them lower-cased and trimmed."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def chain_key(col: Column | str) -> Column:
    """'Harmony Network' and 'harmony' name the same chain: lower-case, drop ' Network'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, r"(?i)\s+network\s*$", "")))


def parse_day(col: Column | str) -> Column:
    """Registry dates are day-first text such as 1/10/2021; bad text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.trim(c), "d/M/yyyy")


def hex_arg(col: Column | str) -> Column:
    """A non-negative integer as a lower-case 0x hex argument (pid 10 -> '0xa')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("0x"), F.lower(F.hex(c.cast("long"))))
