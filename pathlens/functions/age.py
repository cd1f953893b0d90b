"""Birth-year parsing and Korean age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathlens.functions.clock import parse_date


def parse_birth_year(value, strict: bool = True) -> Column:
    """Birth-year text as a ``bigint``.

    NULL stays NULL.  With ``strict`` a value that is not an integer numeral
    fails the job, whatever ``spark.sql.ansi.enabled`` says; otherwise it
    becomes NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    parsed = v.try_cast("bigint")
    if not strict:
        return parsed
    return F.when(v.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("birth year is not an integer: "), v)).cast("bigint"))
    )


def korean_age(birth_year, as_of) -> Column:
    """Korean age: the year of ``as_of`` minus the birth year, plus one."""
    y = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    return (F.lit(parse_date(as_of).year) - y + F.lit(1)).cast("bigint")
