"""Exact arithmetic for monetary amounts.

Profits arrive as doubles, whose sum depends on the order of addition and therefore on partitioning.
To make totals deterministic, each order line is rounded to whole cents before summing. Totals stay
decimals in all intermediate and persisted tables, so a plain ``sum`` re-aggregates them exactly.
They are cast to double only for final output.

Cents are summed as 38-digit decimals, which cannot wrap around. Amounts totalling 1e30 or more
leave too little precision for re-aggregation and fail the job regardless of ANSI mode. An
``amount`` string is a SQL expression of type double.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = "decimal(38, 2)"

_MAX_EXACT_AMOUNT = 1e30

# Even 2**63 amounts below this limit sum to less than 1% of _MAX_EXACT_AMOUNT.
_SAFE_AMOUNT_LIMIT = 10**9

# Below this limit, a half-cent value has at most 15 digits, so exactly one double prints as it.
_HALF_CENT_PRECISION_LIMIT = 10**12


def cents(amount: str) -> Column:
    """Convert to whole cents, rounding half away from zero: 1.005 gives 101, -2.675 gives -268."""
    return F.expr(_cents_sql(amount))


def rounded(amount: str) -> Column:
    """Round to the nearest cent, as a double. Equivalent to Spark's ``round(amount, 2)``."""
    fast_path_sql = f"{_fast_path_cents_sql(amount)} / 100"
    return F.expr(
        f"if({_fits_fast_path_sql(amount)}, {fast_path_sql}, round({amount}, 2))"
    )


def total(amount: str, where: str = "true", times: str = "1") -> Column:
    """Sum amounts exactly after rounding each to cents. Return null if there are none.

    Only rows matching the ``where`` predicate are included, each weighted by ``times``.
    """
    weighted_cents_sql = (
        _cents_sql(amount) if times == "1" else f"{_cents_sql(amount)} * {times}"
    )
    exact_sum = F.expr(
        f"CAST(sum(if({where}, {weighted_cents_sql}, NULL)) * 0.01BD AS {MONEY})"
    )
    # Outside ANSI mode, decimal overflow yields a null that is silently skipped. The overflow check
    # ignores small amounts, so most groups shuffle a null for it instead of a second sum.
    magnitude = F.expr(f"if({where}, abs({amount}) * {times}, NULL)")
    exceeds_limit = (
        F.sum(F.when(magnitude >= _SAFE_AMOUNT_LIMIT, magnitude)) >= _MAX_EXACT_AMOUNT
    )
    return F.when(
        exceeds_limit, F.raise_error("amounts are too large to add exactly")
    ).otherwise(exact_sum)


def zero_if_null(amount: Column) -> Column:
    """Replace a null total with 0."""
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def line_totals(times: str = "1") -> list[Column]:
    """Return aggregate expressions for the order line count (``Lines``) and exact ``Profit``."""
    return [
        F.sum(F.expr(times)).alias("Lines"),
        total("Profit", times=times).alias("Profit"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each pre-aggregated count or total, keeping its column name."""
    return [F.sum(column).alias(column) for column in columns]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, giving null on division by zero. Decimals would keep only six digits."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    casts = {name: df[name].cast("double") for name in decimal_cols}
    return df.withColumns(casts) if casts else df


def _cents_sql(amount: str) -> str:
    fallback_sql = f"CAST(CAST({amount} AS {MONEY}) * 100 AS decimal(38, 0))"
    return f"if({_fits_fast_path_sql(amount)}, {_fast_path_cents_sql(amount)}, {fallback_sql})"


def _fast_path_cents_sql(amount: str) -> str:
    # Rounding applies to the double's decimal representation. Spark's round and cast convert it via
    # a string; comparing it with the half-cent boundary is equivalent and many times faster.
    floor_sql = f"floor(abs({amount}) * 100)"
    return f"({floor_sql} + int(abs({amount}) >= ({floor_sql} + 0.5D) / 100)) * if({amount} < 0, -1, 1)"


def _fits_fast_path_sql(amount: str) -> str:
    return f"abs({amount}) < {_HALF_CENT_PRECISION_LIMIT}"
