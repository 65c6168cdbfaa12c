"""Text forms of values and safe column references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tokens a spreadsheet reader treats as missing: the empty string and these 18 spellings.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def quote(name: str) -> str:
    """Backtick-quote an arbitrary column name (uploads can have dots and spaces in headers)."""
    return "`" + name.replace("`", "``") + "`"


def as_text(c, dtype: T.DataType) -> Column:
    """A value as chart text: booleans as True/False, timestamps as 'YYYY-MM-DD HH:MM:SS'."""
    x = F.col(quote(c)) if isinstance(c, str) else c
    if isinstance(dtype, T.BooleanType):
        return F.when(x, F.lit("True")).when(~x, F.lit("False"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(x, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(x, "yyyy-MM-dd")
    return x.cast("string")
