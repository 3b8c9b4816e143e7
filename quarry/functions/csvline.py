"""Parsing of CSV text lines as Spark column expressions.

Lines are split with a regular expression that understands double-quoted
fields (which may hold commas and escaped quotes), so a table of raw lines
can be parsed where it lies, keeping each line's file and number, without
re-reading files or running Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted string ("" escapes a quote) or unquoted text without quotes or commas. The possessive
# repeats keep fields of any length off the stack.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
# A well-formed line: fields separated by commas, nothing else.
WELL_FORMED = rf"^{FIELD}(?:,{FIELD})*$"
# Each field with the comma before it; lines get a leading comma so every match consumes its
# separator (an empty first field would otherwise be a zero-length match that skips the next comma).
FIELD_WITH_SEPARATOR = rf',({FIELD})'

DATE = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL = r"^-?\d+(\.\d+)?$"
INTEGER = r"^-?\d+$"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def well_formed(line: Column) -> Column:
    """True when every quote is closed and quotes only wrap whole fields."""
    return line.rlike(WELL_FORMED)


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted (``""`` inside quotes becomes ``"``)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_WITH_SEPARATOR), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    ).otherwise(f))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a date; NULL for other shapes or impossible dates."""
    return F.when(text.rlike(DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def parse_decimal_text(text: Column) -> Column:
    """Optional minus, digits, optional dot and digits, as double; else NULL."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """An integer (optional minus) as bigint; NULL otherwise or on overflow."""
    return F.when(text.rlike(INTEGER), text.try_cast("long"))
