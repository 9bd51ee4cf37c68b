"""Text expressions: the list pages' keyword match, full names, prices and money as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Fold only A-Z to a-z; every other letter keeps its case (the search is ASCII-folding)."""
    return F.translate(_col(c), _UPPER, _LOWER)


def normalize_term(term: str | None) -> str:
    """The search term as the list pages use it: surrounding white space removed."""
    return (term or "").strip()


def contains_pattern(term: str) -> str:
    """LIKE pattern for 'column contains term'.

    '%' and '_' in the term keep their wildcard meaning; a backslash is an ordinary
    character, so it is doubled to escape Spark's default LIKE escape.
    """
    folded = term.translate(_ASCII_FOLD).replace("\\", "\\\\")
    return f"%{folded}%"


def matches_any(columns: list[Column], term: str) -> Column:
    """True when one of the columns contains the term, comparing ASCII-folded text."""
    pattern = contains_pattern(term)
    return reduce(lambda a, b: a | b,
                  [F.coalesce(ascii_lower(c).like(pattern), F.lit(False)) for c in columns])


def full_name(first, last) -> Column:
    """First name, one space, last name, as stored."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def price_text(c) -> Column:
    """A price written as the database writes a floating point number as text.

    Up to 15 significant digits, trailing zeros dropped, at least one decimal:
    50 -> '50.0', 19.990000000000002 -> '19.99', 17.991 -> '17.991'.
    """
    g = F.when(_col(c).isNotNull(), F.format_string("%.15g", _col(c)))
    trimmed = F.regexp_replace(g, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def money_text(c, currency: str = "") -> Column:
    """An amount with two decimals, followed by a space and the currency if one is given."""
    return F.when(_col(c).isNotNull(), F.format_string(f"%.2f {currency}".rstrip(), _col(c)))


def euro_text(c) -> Column:
    """A decimal amount of cents as the leaderboards print it: '1234.50 €'."""
    return F.concat(_col(c).cast("decimal(38,2)").cast("string"), F.lit(" €"))
