"""Small helpers for string columns and column names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif, trim

ASCII_WHITESPACE = " \t\n\v\f\r"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, or empty after trimming spaces."""
    return coalesce(trim(text), lit("")) == ""


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def quoted(name: str) -> str:
    """Quote a column name so it can be referenced even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
