"""Human-readable labels built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# sign, leading digit, fraction digits and exponent of Spark's scientific double text
_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def plain_decimal(x: Column) -> Column:
    """Shortest decimal text of a double, without exponent and with at least one fraction digit.

    Spark prints doubles below 1e-3 or from 1e7 in scientific notation
    (``2.777777777777778E-4``); such text is rewritten positionally.
    """
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    frac_len = F.length(frac)

    digits = F.regexp_replace(F.concat(lead, frac), "0+$", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)

    whole = F.concat(sign, lead, frac, F.repeat(F.lit("0"), F.greatest(exp - frac_len, F.lit(0))), F.lit(".0"))
    split = F.concat(sign, lead, F.substr(frac, F.lit(1), exp), F.lit("."), F.substr(frac, exp + 1))
    big = F.when(frac_len <= exp, whole).otherwise(split)
    return F.when(~s.rlike(_SCI), s).when(exp < 0, small).otherwise(big)


def hours_text(seconds: Column) -> Column:
    """Hours of a duration in seconds as plain decimal text (3600 gives ``1.0``)."""
    return plain_decimal(seconds.cast("double") / F.lit(3600.0))


def worklog_label(logged_at: Column, seconds: Column) -> Column:
    """``DD/MM/YYYY HH:MM - <hours>hs``, the way the report lists a work log.

    The time is taken from the timestamp's own text, so a wall-clock time that
    the session's zone skips is still shown as written.
    """
    return F.concat(
        F.regexp_replace(logged_at.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*$", "$3/$2/$1 $4"),
        F.lit(" - "),
        hours_text(seconds),
        F.lit("hs"),
    )
