"""Column expressions that turn the extracts' raw text into typed values.

Every conversion is total: text that does not have the expected shape becomes
NULL instead of failing the job, so one malformed export row can never stop an
ingest of billions of rows. All of them are built-in Spark expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column

# Report and occurrence dates are exported as 12-hour timestamps whose time part
# carries no information, e.g. "03/14/2015 12:00:00 AM".
REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
REPORT_DATE_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$"

INTEGER_SHAPE = r"^\s*(-?\d+)\s*$"
DECIMAL_SHAPE = r"^\s*([-+]?(\d+(\.\d*)?|\.\d+))\s*$"


def report_date(text: ColumnLike) -> Column:
    """Calendar date of an `MM/dd/yyyy hh:mm:ss AM|PM` text; NULL for any other text.

    The shape check rejects other layouts (such as ISO dates) before parsing,
    and the parse rejects impossible dates such as February 30th.
    """
    c = as_column(text)
    return F.when(c.rlike(REPORT_DATE_SHAPE), F.try_to_date(c, REPORT_DATE_FORMAT))


def integer(text: ColumnLike) -> Column:
    """Integer written as an optional minus sign and digits, surrounding white space allowed.

    `07` gives 7, `-1` gives -1; `3.7`, empty text and out-of-range values give NULL.
    """
    c = as_column(text)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))  # the cast skips outer white space


def decimal(text: ColumnLike) -> Column:
    """Double written as a plain decimal number (`34.05`, `-118.2437`, `0`); otherwise NULL."""
    c = as_column(text)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def currency(text: ColumnLike) -> Column:
    """Amount of a money text such as `$52,500`: every character but digits and dots
    is removed and the rest read as a double. Text that leaves nothing, or no number, is NULL."""
    return F.regexp_replace(as_column(text), r"[^0-9.]", "").try_cast("double")
