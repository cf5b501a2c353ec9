"""Normalize the three source formats for municipality codes to a common string join key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheets append this suffix when they interpret a code as a float.
FLOAT_SUFFIX = ".0"


def canonical_key(code: Column) -> Column:
    """Trim a code and strip its float suffix, returning null if the result is empty."""
    code = F.trim(code)
    stripped_code = F.when(
        code.endswith(FLOAT_SUFFIX),
        F.substring(code, 1, F.length(code) - len(FLOAT_SUFFIX)),
    ).otherwise(code)
    return F.when(~code.isin("", FLOAT_SUFFIX), stripped_code)


def strip_check_digit(code: Column) -> Column:
    """Floor-divide an integer code by ten to drop its check digit, which is not validated."""
    quotient = F.call_function("div", code, F.lit(10))
    return (quotient - (code % 10 < 0).cast("int")).cast("string")


def key_from_filename(file_name: Column) -> Column:
    """Return the part of a file name before the first dot or hyphen."""
    return F.substring_index(F.substring_index(file_name, ".", 1), "-", 1)
