"""Parse delimited text stored in a column.

Spark's CSV reader applies one header to all files by position, which silently swaps columns when
a file orders them differently. These expressions let each file be parsed with its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_LINE_END = r"\r?\n"
_HEADER_PREFIX = rf"\A{BYTE_ORDER_MARK}?+(?:{_LINE_END})*+"
_SPACE = r"\p{IsWhite_Space}"

# Possessive quantifiers keep matching time linear and stack depth constant.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_QUOTED_TEXT}"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark from ``text``."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_lines(content: Column) -> Column:
    """Split unquoted file content into lines, keeping empty ones."""
    return F.split(strip_bom(content), _LINE_END)


def split_records(content: Column) -> Column:
    """Split comma-delimited CSV into non-empty records, preserving line breaks inside quotes."""
    pattern = rf"({_RECORD})(?:{_LINE_END}|\z)"
    return F.array_remove(
        F.regexp_extract_all(strip_bom(content), F.lit(pattern), 1), ""
    )


def extract_through_header(content: Column, quoted: bool) -> Column:
    """Return the file content up to and including the header's line terminator."""
    return F.regexp_extract(content, _HEADER_PREFIX + _whole(quoted), 0)


def extract_header(content: Column, quoted: bool) -> Column:
    """Return the file's header, including its line terminator."""
    return F.regexp_extract(content, f"{_HEADER_PREFIX}({_whole(quoted)})", 1)


def split_chunks(text: Column, quoted: bool, chunk_size: int) -> Column:
    """Split ``text`` losslessly into chunks of at most ``chunk_size`` records."""
    pattern = f"(?:{_whole(quoted)}){{1,{chunk_size}}}+"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 0), "")


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check if ``line`` ends inside a quoted field. Only a quote at a field's start opens one."""
    line = F.concat(F.lit('"'), line) if starts_inside else line
    return line.rlike(rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z')


def closes_quotes(line: Column) -> Column:
    """Check if ``line`` would close a quoted field continued from the previous line."""
    return ~line.rlike(rf"\A{_QUOTED_TEXT}\z")


def split_fields(record: Column) -> Column:
    """Split a comma-delimited CSV record into fields, keeping their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def normalize_title(title: Column) -> Column:
    """Normalize a column name, keeping case and accents: ``Temp. (C)`` becomes ``Temp_C``."""
    trimmed = F.regexp_replace(title, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")
    sanitized = F.regexp_replace(trimmed, rf"[^\p{{L}}\p{{N}}_{_SPACE}]", "")
    return F.regexp_replace(sanitized, f"{_SPACE}+", "_")


def _whole(quoted: bool) -> str:
    """Return a regex that matches one record and its line terminator."""
    return (_RECORD if quoted else r"[^\n]*+") + rf"(?:{_LINE_END}|\z)"
