"""The dashboard's five optional filter arguments and their rules.

An argument is supplied when it is neither NULL nor the empty string.  The
month must read as an optional sign and decimal digits, surrounding white
space allowed; anything else is an invalid request.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from headwise.schema import BANDS

# Accepted month text: optional sign and decimal digits, white space around.
MONTH_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
_MONTH_RE = re.compile(r"\s*[+-]?[0-9]+\s*", re.ASCII)


class InvalidRequest(ValueError):
    """A request the endpoint rejects, such as a month that is not an integer."""


def is_supplied(value: object) -> bool:
    """True unless the argument is missing (None) or empty."""
    return value is not None and value != ""


def parse_month(value: object) -> int | None:
    """Month number of a supplied argument; None when not supplied.

    Integers pass through.  Text must be an optional sign and decimal digits
    with optional surrounding white space; other text raises InvalidRequest.
    Out-of-range numbers such as 0 or 13 are returned and match nothing.
    """
    if not is_supplied(value):
        return None
    if isinstance(value, bool):
        raise InvalidRequest(f"month is not an integer: {value!r}")
    if isinstance(value, int):
        return value
    text = str(value)
    if not _MONTH_RE.fullmatch(text):
        raise InvalidRequest(f"month is not an integer: {value!r}")
    return int(text.strip())


@dataclass(frozen=True)
class Selection:
    """One dashboard selection: the five optional filters as sent."""

    line: str | None = None
    stop: str | None = None
    day: str | None = None
    time_of_day: str | None = None
    month: str | int | None = None

    def month_number(self) -> int | None:
        return parse_month(self.month)

    def band(self) -> str | None:
        """The time band if it is one of the four; unknown bands are ignored."""
        return self.time_of_day if self.time_of_day in BANDS else None


# Column versions of the same rules, for request logs.

def supplied_col(c: Column) -> Column:
    """Argument column is neither NULL nor ''."""
    return c.isNotNull() & (c != "")


def normalized_col(c: Column) -> Column:
    """NULL or '' becomes NULL; any other value is kept exactly."""
    return F.when(supplied_col(c), c)


def month_is_integer_col(c: Column) -> Column:
    """Supplied month text reads as an integer (never NULL)."""
    return F.coalesce(c.rlike(MONTH_PATTERN), F.lit(False))


def month_invalid_col(c: Column) -> Column:
    """Month supplied and not an integer: the request is invalid."""
    return supplied_col(c) & ~month_is_integer_col(c)


def month_value_col(c: Column) -> Column:
    """Parsed month of a valid supplied argument, else NULL."""
    digits = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(supplied_col(c) & month_is_integer_col(c),
                  digits.try_cast("int"))


def band_ignored_col(c: Column) -> Column:
    """time_of_day supplied but not one of the four bands."""
    return supplied_col(c) & ~c.isin(*BANDS)
