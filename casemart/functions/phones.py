"""Phone number validation. The warehouse stores them as integers, so only local ones are valid."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

from casemart.functions.columns import ColumnOrName, as_column

# First digits of a number written without a country code.
LOCAL_FIRST_DIGITS = ("0", "8")


def is_local(phone: ColumnOrName) -> Column:
    return substring(phone, 1, 1).isin(*LOCAL_FIRST_DIGITS)


def parse_phone_number(phone: ColumnOrName) -> Column:
    """Cast a local number of ASCII digits to a long. Return null for other input or on overflow."""
    phone = as_column(phone)
    return when(is_local(phone) & _is_digits(phone), phone.try_cast("long"))


def phone_error_reason(phone: ColumnOrName) -> Column:
    """Return why parsing fails (missing, prefix, not_digits or overflow), or null if valid."""
    phone = as_column(phone)
    return (
        when(phone.isNull() | (phone == ""), "missing")
        .when(~is_local(phone), "prefix")
        .when(~_is_digits(phone), "not_digits")
        .when(phone.try_cast("long").isNull(), "overflow")
    )


def _is_digits(phone: Column) -> Column:
    # A cast alone would accept surrounding whitespace, and `$` would allow a trailing newline.
    return phone.rlike(r"\A[0-9]+\z")
