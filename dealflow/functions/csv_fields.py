"""Strict parsing of single-line CSV records.

Spark's CSV reader is too permissive for data sent to a downstream system: it accepts unclosed
quotes, parses `12,50` as 1250 and rounds `1.005` to two decimal places. These expressions return null
instead, so the line can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD = r'(?:"((?:[^"\n]++|"")*+)"|([^",\n]*+))'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_record(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Return null if the quoting is malformed."""
    # A line never contains a newline, so it is a safe temporary delimiter while the quotes are stripped.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2")
    fields = F.split(
        F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), fields
    )


def typed(text: Column, data_type: DataType) -> Column:
    """Strictly cast a string to `data_type`. Return null if it is empty, malformed or would lose precision."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"\A(?:{_pattern_for_type(data_type)})\z"), text.try_cast(data_type)
    )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"[+-]?\d+"
    if isinstance(data_type, DecimalType):
        return rf"[+-]?(?=\.?\d)\d*(?:\.\d{{0,{data_type.scale}}}0*)?"
    if isinstance(data_type, DateType):
        return r"(?!0000)\d{4}-\d{2}-\d{2}"
    raise TypeError(f"CSV fields of type {data_type.simpleString()} are not supported")
