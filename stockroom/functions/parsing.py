"""Column expressions that turn delivered feed text into typed values.

Every feed column is landed as text exactly as delivered. These helpers
parse it with built-in Spark expressions only, so the work stays inside
whole-stage code generation; a value that does not parse becomes null
and the validation rules decide what that means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns the feeds must follow.
DIGITS = r"^[0-9]+\z"
MONEY = r"^[0-9]+(\.[0-9]{1,2})?\z"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "dd/MM/yyyy"
# The product feed writes this date for "no date".
NO_DATE = "01/01/1900"
# The feeds write this text for "unknown".
NULL_TEXT = "NULL"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """The value without surrounding white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")


def null_text(c: str | Column, sentinel: str = NULL_TEXT) -> Column:
    """The value, or null when it is the sentinel text."""
    c = col(c)
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True when the value is null or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def digits_int(c: str | Column) -> Column:
    """A digit string, surrounding blanks ignored, as int; null otherwise."""
    t = F.trim(col(c))
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def money(c: str | Column) -> Column:
    """Digits with at most two decimals that fit decimal(10,2); null otherwise."""
    t = F.trim(col(c))
    return F.when(t.rlike(MONEY), t.try_cast("decimal(10,2)"))


def day_first_date(c: str | Column) -> Column:
    """A valid dd/MM/yyyy date; null for anything else, 31/02/2024 included."""
    c = col(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, DAY_FIRST_FORMAT))


def rule_list(rules: dict[str, Column]) -> Column:
    """Sorted, distinct names of the rules whose condition is true.

    The names are joined and split again: functions that take a lambda, like those that filter or sort an array, keep
    Spark from compiling their arguments, here every parsed value of a line.
    """
    names = F.concat_ws(",", *[F.when(rules[name], F.lit(name)) for name in sorted(rules)])
    return F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ","))


def breaks_any(rules: dict[str, Column]) -> Column:
    """Whether any of the rules' conditions is true; never null."""
    broken = F.lit(False)
    for condition in rules.values():
        broken = broken | F.coalesce(condition, F.lit(False))
    return broken


def apply_defaults(df, defaults: dict[str, object]):
    """Add each column the input lacks with its default value; columns present are left alone.

    A column that is present but null keeps its null, so the validation rules
    still see an explicit null as missing.
    """
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def too_long(c: str | Column, limit: int) -> Column:
    return F.coalesce(F.length(col(c)) > F.lit(limit), F.lit(False))
