"""Column expressions that cut texts into words: runs of anything but ASCII white space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """The text's words with one space between them; empty for a null text."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " "))


def count_words(spaced: Column) -> Column:
    """Number of words in a text that `single_spaced` returned."""
    gaps = F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", 0).otherwise(gaps + 1).cast("long")
