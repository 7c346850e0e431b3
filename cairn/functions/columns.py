"""Column-level helpers shared by every operator.

Header names in uploaded tables may hold dots, spaces, back-ticks or non-ASCII
letters, so every reference to a column goes through :func:`qcol`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def utc_date(ts: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    day = F.lit(86_400_000_000)
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def quote(name: str) -> str:
    """Back-tick quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """A column reference that survives dots, spaces and back-ticks."""
    return F.col(quote(name))


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, decimal and floating types count as numeric."""
    return isinstance(dt, T.NumericType)


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric_type(f.dataType)]


def missing(field: T.StructField) -> Column:
    """True when the value is NULL, or NaN in a floating column."""
    c = qcol(field.name)
    if isinstance(field.dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_predicate(df: DataFrame) -> Column:
    """True for rows with no NULL in any column and no NaN in a floating one.

    Written as a conjunction of ``IS NOT NULL`` terms so that the null checks can
    be pushed into the scan.
    """
    terms = []
    for f in df.schema.fields:
        c = qcol(f.name)
        terms.append(c.isNotNull())
        if isinstance(f.dataType, FLOATING):
            terms.append(~F.isnan(c))
    pred = F.lit(True)
    for t in terms:
        pred = pred & t
    return pred


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def normal_block(c: Column) -> Column:
    """Survey block code with white space trimmed and letters upper-cased."""
    return F.upper(F.trim(c))


def normal_workload(c: Column) -> Column:
    return F.lower(F.trim(c))


def sql_type_name(dt: T.DataType) -> str:
    """Lower-case SQL type name as Spark prints it (``int``, ``bigint`` ...)."""
    return dt.simpleString().lower()
