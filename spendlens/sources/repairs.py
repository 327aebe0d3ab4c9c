"""Normalize values exported in nonstandard formats, typically by spreadsheets.

Only unambiguous formats are converted. Placeholders such as "n/a", invalid dates and fractional
click counts are left unchanged, so their lines stay in quarantine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import COUNTERS
from spendlens.sources.exports import Repairs

_DIGITS = r"([0-9]+|[1-9][0-9]{0,2}(,[0-9]{3})+)"


def plain_amount(text: Column) -> Column:
    """Strip the dollar sign and thousands separators: "$1,204.10" becomes "1204.10".

    Without a dollar sign or decimal point, a comma could be a decimal separator, so it is kept.
    """
    is_amount = text.rlike(rf"\A-?(\${_DIGITS}(\.[0-9]+)?|{_DIGITS}\.[0-9]+)\z")
    return F.when(is_amount, F.translate(text, "$,", "")).otherwise(text)


def plain_count(text: Column) -> Column:
    """Strip thousands separators and a zero fractional part: "1,204.0" becomes "1204"."""
    is_count = text.rlike(rf"\A-?{_DIGITS}(\.00?)?\z")
    return F.when(is_count, F.regexp_replace(text, r",|\.0+", "")).otherwise(text)


def iso_date(text: Column) -> Column:
    """Convert a slash-separated date to ISO format if it is unambiguous (the day is above 12)."""
    day = "(1[3-9]|[23][0-9])"
    month = "(0[1-9]|1[0-2])"
    year = "([0-9]{4})"
    day_first = F.regexp_replace(text, rf"\A{day}/{month}/{year}\z", "$3-$2-$1")
    return F.regexp_replace(day_first, rf"\A{month}/{day}/{year}\z", "$3-$1-$2")


STANDARD_REPAIRS: Repairs = {
    "spend": plain_amount,
    **dict.fromkeys(COUNTERS, plain_count),
    "date": iso_date,
}
