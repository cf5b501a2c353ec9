"""Parse raw strings into typed values. These expressions never raise on malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used by weather stations, matched case-insensitively.
MISSING_TOKENS = ("", "null", "NA", "N/A", "NaN", "inf", "-inf")

# Matches the first number in free text, after commas have been replaced with dots.
FIRST_NUMBER = r"[-+]?[0-9]*\.?[0-9]+"

_DECIMAL = r"[-+]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][-+]?[0-9]++)?"

# Fast path for nearly all measurements: cheap to match and too short to overflow.
_PLAIN_DECIMAL = r"[0-9]{1,9}+[.,]?+[0-9]{0,9}+"

_YEAR = "(?!0000)[0-9]{4}"


def full_match(text: Column, pattern: str) -> Column:
    """Check if all of ``text`` matches. Avoids ``$``, which would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, returning null if it is invalid."""
    text = F.trim(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(full_match(text, _YEAR + "[0-9]{4}"), iso_date.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    text = F.trim(text)
    return F.when(full_match(text, _YEAR + "-[0-9]{2}-[0-9]{2}"), text.try_cast("date"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma or point, returning null if missing and NaN if invalid.

    Encoding all three outcomes in one value means each field is parsed only once.
    """
    missing_pattern = "(?i) *+(?:{}) *".format("|".join(MISSING_TOKENS))
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return (
        F.when(full_match(text, _PLAIN_DECIMAL), number)
        .when(
            full_match(text, f" *{_DECIMAL} *"),
            F.coalesce(finite_or_null(number), F.lit(math.nan)),
        )
        .when(~full_match(text, missing_pattern), math.nan)
    )


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits, returning null for anything else."""
    return F.when(full_match(text, " *[-+]?[0-9]{1,18} *"), text.try_cast("bigint"))


def extract_first_number(text: Column) -> Column:
    """Return the first number in ``text`` as a string, or an empty string if there is none."""
    return F.regexp_extract(F.replace(text, F.lit(","), F.lit(".")), FIRST_NUMBER, 0)


def extract_number(text: Column) -> Column:
    """Parse the first number in free text: ``65,5 %`` gives 65.5, and ``1.234,56`` gives 1.234."""
    number_text = extract_first_number(text)
    return F.when(number_text != "", number_text.cast("double"))
