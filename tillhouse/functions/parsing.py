"""Parse raw feed strings into typed values. Malformed input returns null instead of raising.

Spark's casts alone are too permissive: they accept ``1e3`` as a number and ``2018-7`` as a
timestamp. The number and timestamp parsers therefore validate the format with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A-?\d{1,9}(\.\d{1,6})?\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def read_number(text: Column | str) -> Column:
    """Parse a decimal with an optional minus sign and up to 9 integer and 6 fractional digits."""
    return _cast_if_matches(text, _NUMBER, "decimal(15,6)")


def read_whole_number(text: Column | str) -> Column:
    """Parse to an integer, rounding half away from zero: ``02``, ``2.0`` and ``1.5`` all give 2."""
    return F.round(read_number(text)).cast("int")


def read_timestamp(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp (space or ``T`` separator) or a date."""
    return _cast_if_matches(text, _TIMESTAMP, "timestamp_ntz")


def parse_json_document(text: Column | str) -> Column:
    """Parse a JSON object's top-level fields into a map, keeping non-string values as JSON text."""
    return F.from_json(text, "map<string,string>", _STRICT_JSON)
