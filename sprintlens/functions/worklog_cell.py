"""Parsing of the work-log cells of an issue export row.

A cell reads ``comment;D/M/YYYY H:MM;author;seconds``. The comment may itself
hold ``;``, so the cell is split at its last three separators.

The parse works on a row's whole array of cells and is built as a chain of
``transform`` stages: each stage computes a few fields once from the previous
stage's struct. Written as one flat expression, the split and the date parts
would be re-evaluated inside every branch that uses them. Everything stays in
the JVM, runs in linear time and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D/M/YYYY H:MM: day, month and hour with one or two digits, minutes with two.
TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

SECONDS_PATTERN = r"^[0-9]+$"


def parse_cells(cells: Column | str) -> Column:
    """Array of ``(slot, cell, comment, logged_at, author, seconds, valid)``, one per non-empty cell.

    ``slot`` is the cell's 0-based position. ``valid`` is false for cells with
    fewer than three ``;``, a time that is not ``D/M/YYYY H:MM`` or not a real
    date and time, or seconds that are not plain digits. Null and empty cells
    are left out.
    """
    c = F.col(cells) if isinstance(cells, str) else cells
    split = F.filter(
        F.transform(c, lambda cell, i: F.struct(i.alias("slot"), cell.alias("cell"), F.split(cell, ";").alias("parts"))),
        lambda x: x["cell"].isNotNull() & (x["cell"] != ""),
    )
    fields = F.transform(
        split,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["cell"].alias("cell"),
            (F.size(x["parts"]) >= 4).alias("has_fields"),
            F.try_element_at(x["parts"], F.lit(-3)).alias("time_text"),
            F.try_element_at(x["parts"], F.lit(-2)).alias("author"),
            F.try_element_at(x["parts"], F.lit(-1)).alias("seconds_text"),
        ),
    )
    checked = F.transform(
        fields,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["cell"].alias("cell"),
            F.when(
                x["has_fields"],
                F.substr(
                    x["cell"],
                    F.lit(1),
                    F.length(x["cell"]) - F.length(x["time_text"]) - F.length(x["author"]) - F.length(x["seconds_text"]) - 3,
                ),
            ).alias("comment"),
            F.when(x["has_fields"], x["author"]).alias("author"),
            (x["has_fields"] & x["time_text"].rlike(TIME_PATTERN)).alias("time_ok"),
            # one-character separators keep Java's split on its fast path
            F.split(F.translate(x["time_text"], "/ :", "---"), "-").alias("numbers"),
            F.when(x["has_fields"] & x["seconds_text"].rlike(SECONDS_PATTERN), x["seconds_text"].try_cast("bigint")).alias(
                "seconds"
            ),
        ),
    )

    def number(x: Column, i: int) -> Column:
        return F.try_element_at(x["numbers"], F.lit(i)).try_cast("int")

    timed = F.transform(
        checked,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["cell"].alias("cell"),
            F.coalesce(x["comment"], F.lit("")).alias("comment"),
            F.when(
                x["time_ok"],
                F.try_make_timestamp_ntz(
                    years=number(x, 3), months=number(x, 2), days=number(x, 1),
                    hours=number(x, 4), mins=number(x, 5), secs=F.lit(0),
                ),
            ).alias("logged_at"),
            x["author"].alias("author"),
            x["seconds"].alias("seconds"),
        ),
    )
    return F.transform(
        timed,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["cell"].alias("cell"),
            x["comment"].alias("comment"),
            x["logged_at"].alias("logged_at"),
            x["author"].alias("author"),
            x["seconds"].alias("seconds"),
            (x["logged_at"].isNotNull() & x["seconds"].isNotNull()).alias("valid"),
        ),
    )
