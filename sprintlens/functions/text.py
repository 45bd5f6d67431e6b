"""Text column expressions: accent folding, words and substrings.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with diacritics and their plain forms, in matching order
# (lower case first, then capitals). Nothing else is changed by folding.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
PLAIN_LETTERS = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"

# Stand-in assignee for issues nobody is assigned to ("team" in Portuguese).
UNASSIGNED = "Time"


def fold_accents(col: Column | str) -> Column:
    """Remove diacritics from Latin letters; all other characters stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, ACCENTED_LETTERS, PLAIN_LETTERS)


def report_name(col: Column | str) -> Column:
    """The person a report row is credited to: folded name, or the team placeholder."""
    return F.coalesce(fold_accents(col), F.lit(UNASSIGNED))


def first_word(col: Column | str) -> Column:
    """Text before the first space (the whole text when it has none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)


def last_words(col: Column | str, n: int = 3) -> Column:
    """The last ``n`` space-separated words; shorter text is returned whole."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", -n)


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
