"""Typing text fields of landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as NULL in landed CSV text: the NULL spellings of
# spreadsheet and pandas exports.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "None", "n/a", "#N/A"]


def null_if_token(c: Column, tokens=tuple(NULL_TOKENS)) -> Column:
    return F.when(~c.isin(list(tokens)), c)


def typed(c: Column, data_type: T.DataType) -> Column:
    """Landed text to ``data_type``; NULL tokens and malformed values become NULL.

    ``try_cast`` keeps a malformed value from failing the job; integers may
    carry leading zeros.
    """
    text = null_if_token(c)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        text = F.trim(text)
    return text.try_cast(data_type)
