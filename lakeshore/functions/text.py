"""Column expressions for text cleaning and strict number parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors without Python.

Number rules (the same everywhere in the package):

* an integer is an optional ``+``/``-`` followed by ASCII digits, leading
  zeros allowed, within the target range; ``12.0``, ``1e3`` and ``abc`` are not;
* a decimal is an optional sign, ASCII digits, an optional ``.`` fraction of
  digits and an optional exponent; ``0,92`` (decimal comma) is not.

Spark's own cast is more lenient (it trims control characters, accepts
``NaN``, ``Infinity`` and Java float suffixes), so every conversion is guarded
by a regular expression and then done with ``try_cast``, which returns NULL on
overflow instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
FIRST_DIGITS_PATTERN = r"([0-9]+)"
# Space, tab, carriage return and line feed: what a lenient reader strips.
LOOSE_BLANKS = " \t\r\n"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col_of(c), F.lit(" "))


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.trim(col_of(c), F.lit(LOOSE_BLANKS))


def is_int_text(c: str | Column) -> Column:
    """True when the text has integer syntax (range not checked)."""
    return col_of(c).rlike(INT_PATTERN)


def is_decimal_text(c: str | Column) -> Column:
    return col_of(c).rlike(DECIMAL_PATTERN)


def parse_int(c: str | Column, type_name: str = "int") -> Column:
    """Strict text -> integer; NULL for bad syntax or out of range."""
    c = col_of(c)
    return F.when(is_int_text(c), c.try_cast(type_name))


def parse_float(c: str | Column, type_name: str = "float") -> Column:
    """Strict text -> float (nearest 32-bit value by default); NULL otherwise,
    including numbers beyond the type's range (which would be infinite)."""
    c = col_of(c)
    value = c.try_cast(type_name)
    finite = F.abs(value) < F.lit(float("inf")).cast(type_name)
    return F.when(is_decimal_text(c) & finite, value)


def first_int(c: str | Column) -> Column:
    """First maximal run of ASCII digits as an int; NULL when none or too big."""
    return F.regexp_extract(col_of(c), FIRST_DIGITS_PATTERN, 1).try_cast("int")


def unicode_strip_lower(c: str | Column) -> Column:
    """Strip Unicode white space (tab, no-break space, ...) and lowercase."""
    stripped = F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped)
