"""Parse dates and numbers from raw string columns.

Each function takes a SQL expression, so column names containing spaces need backticks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_DATE = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PADDED_DECIMAL = rf" *+{_DECIMAL} *+"
_SCIENTIFIC = rf"{_DECIMAL}(?:[eE][+-]?[0-9]++)?"
_BOOLEAN = r"(?i)true|false"


def day_first_date(text: str) -> Column:
    """Parse a d/m/yyyy string, returning null for invalid dates and any other format.

    The date is built from its components, so the session time zone and parser policy do not apply.
    """
    return F.expr(f"""
        CASE WHEN {_full_match_sql(text, _DAY_FIRST_DATE)} THEN date(try_make_timestamp_ntz(
            int(substring_index({text}, '/', -1)),
            int(substring_index(substring_index({text}, '/', 2), '/', -1)),
            int(substring_index({text}, '/', 1)),
            0, 0, 0
        )) END
    """)


def parse_decimal(text: str) -> Column:
    """Parse a plain, optionally space-padded decimal as a double. Return null for other input.

    Stricter than a cast, which would also accept ``NaN``, ``Infinity``, ``1e3`` and ``12d``.
    """
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _PADDED_DECIMAL)} THEN double({text}) END"
    )


def price(text: str) -> Column:
    """Parse a price as a double, or null if malformed. Strips trailing ``%``, so ``7%`` gives 7."""
    return parse_decimal(f"trim(TRAILING '%' FROM {text})")


def is_bad_price(text: str) -> Column:
    """Check whether a price is non-null but cannot be parsed. Never returns null."""
    return F.expr(f"{text} IS NOT NULL") & price(text).isNull()


def narrowest_type(text: str) -> Column:
    """Infer a value's type name: the first of int, bigint, double, boolean and string that fits."""
    return F.expr(f"""
        CASE
            WHEN {_full_match_sql(text, _INTEGER)} AND try_cast({text} AS int) IS NOT NULL THEN 'int'
            WHEN {_full_match_sql(text, _INTEGER)} AND try_cast({text} AS bigint) IS NOT NULL THEN 'bigint'
            WHEN {_full_match_sql(text, _SCIENTIFIC)} THEN 'double'
            WHEN {_full_match_sql(text, _BOOLEAN)} THEN 'boolean'
            WHEN {text} IS NOT NULL THEN 'string'
        END
    """)


def _full_match_sql(text: str, pattern: str) -> str:
    # Anchor with \z because "$" also matches before a trailing newline.
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
