"""Reading the survey's text-coded columns.

Responses arrive as text, as a header-only CSV reader gives them. A code is the
value ``v`` when its trimmed text reads as a number equal to ``v`` ('1.0' is 1);
NULL, empty text, 'NA' and other text are missing. Reading through ``try_cast``
keeps the whole expression inside whole-stage code generation and never throws
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of the responses table that hold numeric codes.
CODE_COLUMNS = (
    "ScenarioOrder",
    "Intervention",
    "PedPed",
    "Barrier",
    "CrossingSignal",
    "DefaultChoiceIsOmission",
    "NumberOfCharacters",
    "DiffNumberOFCharacters",
    "Saved",
    "DescriptionShown",
    "LeftHand",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """The numeric value of a text code, or NULL when it is missing or unreadable."""
    return F.trim(_col(c)).try_cast("double")


def code_is(c: str | Column, value: float) -> Column:
    """True when the code reads as ``value``; NULL when the code is missing."""
    return code(c) == F.lit(float(value))


def whole_code(c: str | Column) -> Column:
    """The code as an integer when it reads as a whole number, else NULL."""
    v = code(c)
    return F.when(v == F.floor(v), v.try_cast("int"))



def unstated(c: str | Column) -> Column:
    """True for a demographic answer that was not given: NULL, empty or 'null'."""
    x = _col(c)
    return x.isNull() | (F.trim(x) == F.lit("")) | (F.lower(F.trim(x)) == F.lit("null"))


def stated_age(c: str | Column = "Review_age") -> Column:
    """Self-reported age as an integer 1..120, or NULL.

    Only trimmed text made of ASCII digits counts, so '34.5', '1e2', words and
    pasted text are unstated; 0 and values above 120 are unstated too.
    """
    t = F.trim(_col(c))
    age = F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))
    return F.when((age >= 1) & (age <= 120), age)


def utc_day(c: str | Column = "submitted_at") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
