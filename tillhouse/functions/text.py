"""String normalization for codes, labels, place names and zip prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_LENGTH = 5


def upper_code(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def lower_label(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def place_name(text: Column | str) -> Column:
    """Convert a place name to title case, treating spaces and hyphens as word boundaries.

    ``initcap`` would not capitalize the letter after a hyphen.
    """
    words = F.split(lower_label(text), "(?<=[ -])")
    capitalized = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(capitalized, "")


def zip_prefix(text: Column | str) -> Column:
    """Left-pad to five characters to restore leading zeros, truncating longer values."""
    return F.lpad(text, ZIP_LENGTH, "0")


def trimmed_length(text: Column | str) -> Column:
    """Return the length of the trimmed string, or 0 for null."""
    return F.coalesce(F.length(F.trim(text)), F.lit(0))
