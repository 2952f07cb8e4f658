"""Column expressions of the cleaning steps.

All are built-in Spark expressions, so they run inside whole-stage code generation
and need no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Duration bands of a track, in seconds: below 150 is 'low', below 300 'medium',
#: anything else, including a missing duration, 'high'.
LOW_BELOW = 150
MEDIUM_BELOW = 300

#: The project's e-mail address pattern, ASCII letters only. The pattern is written
#: as ``^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$`` in the address checker;
#: its ``$`` also accepts one final line feed, which ``\n?\z`` states exactly in the
#: JVM regex dialect (a bare JVM ``$`` would also accept ``\r\n``).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_flag(duration: str | Column = "duration_sec") -> Column:
    """'low' / 'medium' / 'high' band of a duration; NULL falls through to 'high'."""
    d = _col(duration)
    return (F.when(d < LOW_BELOW, F.lit("low"))
            .when(d < MEDIUM_BELOW, F.lit("medium"))
            .otherwise(F.lit("high")))


def replace_hyphens(title: str | Column = "track_name") -> Column:
    """Each '-' (U+002D only) becomes one space; length and everything else kept."""
    return F.translate(_col(title), "-", " ")


def upper_name(name: str | Column = "user_name") -> Column:
    """Full Unicode upper-casing (``ß`` -> ``SS``, dotless ``ı`` -> ``I``); NULL stays."""
    return F.upper(_col(name))


def is_valid_email(email: str | Column = "email") -> Column:
    """True when the whole address matches :data:`EMAIL_PATTERN`; NULL gives False."""
    return F.coalesce(_col(email).rlike(EMAIL_PATTERN), F.lit(False))


def release_year(release_date: str | Column = "release_date") -> Column:
    """Calendar year of a date, NULL for a NULL date."""
    return F.year(_col(release_date))


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL by ``value`` in every numeric column; other types keep NULL."""
    return df.fillna(value)


def drop_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop the named columns; names that are not present are ignored."""
    return df.drop(*columns)
