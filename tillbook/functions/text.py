"""Normalise IDs, names and contact details for matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def plain_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and keep only letters (of any script)."""

    # Spark has no Unicode normalisation. The UDF is nested so it is pickled by value for executors.
    @F.pandas_udf("string")
    def normalise_nfd(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.regexp_replace(F.lower(normalise_nfd(name)), r"\P{L}+", "")


def email_key(email: Column | str) -> Column:
    """Normalise an email address for matching. Return null for placeholders without an ``@``."""
    address = lower_trim(email)
    return F.when(address.contains("@"), address)


def phone_key(phone: Column | str) -> Column:
    """Extract the digits of a phone number. Return null for placeholders with too few digits."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
