"""Cleaning operators: trim, fill defaults, extract digits, cast.

Each operator is a single projection, so a whole recipe collapses into one
``Project`` over the scan: no shuffle, no Python, one pass over the input.

``on_error`` decides what a value that does not convert does:

* ``"null"``  the value becomes NULL and the row is kept;
* ``"raise"`` the job fails with an error naming the column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshore.functions.text import (
    first_int,
    is_decimal_text,
    is_int_text,
    parse_float,
    parse_int,
    trim_spaces,
)

# The twelve columns of the HR CSV file, in the file's usual order.
HR_COLUMNS = (
    "enrollee_id", "city", "city_development_index", "gender",
    "enrolled_university", "education_level", "major_discipline", "experience",
    "company_size", "company_type", "last_new_job", "training_hours",
)

# What NULL becomes in the eight category columns of the HR file.
HR_DEFAULTS = {
    "gender": "Unknown",
    "enrolled_university": "no_info",
    "education_level": "Unknown",
    "major_discipline": "Unknown",
    "company_size": "Unknown",
    "company_type": "Unknown",
    "last_new_job": "never",
    "experience": "0",
}

# Columns of the cleaned warehouse table, in table order.
HR_CLEAN_COLUMNS = HR_COLUMNS + ("experience_num",)

HR_CLEAN_SCHEMA = (
    "enrollee_id int, city string, city_development_index float, gender string, "
    "enrolled_university string, education_level string, major_discipline string, "
    "experience string, company_size string, company_type string, "
    "last_new_job string, training_hours int, experience_num int"
)

_ON_ERROR = ("null", "raise")


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def _check_mode(on_error: str) -> None:
    if on_error not in _ON_ERROR:
        raise ValueError(f"on_error must be one of {_ON_ERROR}, got {on_error!r}")


def _guard(src: Column, valid: Column, converted: Column, name: str, on_error: str) -> Column:
    """Apply the error policy to a conversion of ``src``."""
    if on_error == "null":
        return converted
    bad = src.isNotNull() & (~valid | converted.isNull())
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"cannot convert {name}: '"), src, F.lit("'")))).otherwise(converted)


# -- expression builders (used by the operators and by the recipe) ---------

def int_expr(c: Column, name: str, on_error: str = "null") -> Column:
    return _guard(c, is_int_text(c), parse_int(c), name, on_error).cast("int")


def float_expr(c: Column, name: str, on_error: str = "null") -> Column:
    return _guard(c, is_decimal_text(c), parse_float(c), name, on_error).cast("float")


def first_int_expr(c: Column, name: str, on_error: str = "null") -> Column:
    value = first_int(c)
    return _guard(c, value.isNotNull(), value, name, on_error).cast("int")


# -- operators --------------------------------------------------------------

def trim_all(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip outer U+0020 spaces from text columns; other columns pass through.

    ``columns`` defaults to every string column. A named non-string column
    is made a string first. Tabs, no-break spaces and inner spaces stay, a
    value of only spaces becomes empty text, NULL stays NULL.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    require_columns(df, columns)
    chosen = set(columns)
    return df.select([
        trim_spaces(F.col(c).cast("string")).alias(c) if c in chosen else F.col(c)
        for c in df.columns
    ])


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL (never empty or blank text) with a constant per column."""
    require_columns(df, defaults)
    return df.select([
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ])


def extract_first_int(df: DataFrame, src: str, dst: str, on_error: str = "null") -> DataFrame:
    """Add ``dst``: the first run of ASCII digits of ``src`` as an int.

    Signs, fractions and comparators are ignored (``>20`` -> 20,
    ``-3.5`` -> 3). No digit, or a run beyond the int range, does not
    convert. ``src`` is kept.
    """
    _check_mode(on_error)
    require_columns(df, [src])
    return df.withColumn(dst, first_int_expr(F.col(src), src, on_error))


def cast_int(df: DataFrame, columns: Sequence[str], on_error: str = "null") -> DataFrame:
    """Text to 32-bit integer in place (optional sign and ASCII digits)."""
    _check_mode(on_error)
    require_columns(df, columns)
    return df.withColumns({c: int_expr(F.col(c), c, on_error) for c in columns})


def cast_float(df: DataFrame, columns: Sequence[str], on_error: str = "null") -> DataFrame:
    """Text to 32-bit float in place (plain decimal numbers only)."""
    _check_mode(on_error)
    require_columns(df, columns)
    return df.withColumns({c: float_expr(F.col(c), c, on_error) for c in columns})


@dataclass(frozen=True)
class Recipe:
    """A declarative cleaning recipe: trim, fill, extract, cast, in that order."""

    required: tuple[str, ...]
    defaults: Mapping[str, str] = field(default_factory=dict)
    extractions: tuple[tuple[str, str], ...] = ()  # (source, new column)
    int_columns: tuple[str, ...] = ()
    float_columns: tuple[str, ...] = ()
    on_error: str = "null"
    output: tuple[str, ...] | None = None  # None keeps every column


HR_RECIPE = Recipe(
    required=HR_COLUMNS,
    defaults=HR_DEFAULTS,
    extractions=(("experience", "experience_num"),),
    int_columns=("enrollee_id", "training_hours"),
    float_columns=("city_development_index",),
    on_error="null",
    output=HR_CLEAN_COLUMNS,
)


def recipe_columns(recipe: Recipe, columns: Sequence[str]) -> dict[str, Column]:
    """The recipe as one named expression per output column.

    ``columns`` are the input's text columns. Useful on its own when the
    cleaned values are needed next to other columns (file metadata, raw text).
    """
    _check_mode(recipe.on_error)
    missing = [c for c in recipe.required if c not in columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    exprs: dict[str, Column] = {c: trim_spaces(F.col(c).cast("string")) for c in columns}
    for c, value in recipe.defaults.items():
        exprs[c] = F.coalesce(exprs[c], F.lit(value))
    for src, dst in recipe.extractions:
        exprs[dst] = first_int_expr(exprs[src], src, recipe.on_error)
    for c in recipe.int_columns:
        exprs[c] = int_expr(exprs[c], c, recipe.on_error)
    for c in recipe.float_columns:
        exprs[c] = float_expr(exprs[c], c, recipe.on_error)
    names = recipe.output if recipe.output is not None else list(exprs)
    return {name: exprs[name] for name in names}


def etl_pipeline(df: DataFrame, recipe: Recipe = HR_RECIPE,
                 columns: Sequence[str] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Clean ``df`` by ``recipe`` in one projection.

    ``columns`` are the text columns to clean (default: all). ``keep`` names
    columns passed through untouched in front of the cleaned ones, for
    example file metadata.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keep]
    exprs = recipe_columns(recipe, columns)
    return df.select([F.col(k) for k in keep] + [e.alias(n) for n, e in exprs.items()])


def clean_hr(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The HR preset: the thirteen warehouse columns from the twelve CSV ones."""
    return etl_pipeline(df, HR_RECIPE, keep=keep)
