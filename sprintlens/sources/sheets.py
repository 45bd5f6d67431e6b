"""Sprint workbooks stored as cells: ``(workbook_path, sheet, row_no, col_no, kind, value)``.

Each sheet's first row (``row_no`` 0) is its header. Blank cells have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.dates import folder_of

PLAN_SHEET = "Original Plan"
CAPACITY_SHEET = "Assignee Sprint Time"


def sheet_headers(cells: DataFrame) -> DataFrame:
    """Header text of every column of every sheet: ``(sprint_id, sheet, col_no, header)``."""
    return cells.where(F.col("row_no") == 0).select(
        folder_of("workbook_path").alias("sprint_id"), "sheet", "col_no", F.col("value").alias("header")
    )


def read_planning_sheets(cells: DataFrame, sheet: str | None = None) -> DataFrame:
    """Long rows ``(sprint_id, sheet, row_pos, col_no, header, kind, value)`` of the data cells.

    ``row_pos`` is ``row_no - 1``; the header is the text of the row-0 cell in
    the same column, null when there is none. With ``sheet`` given, only that
    sheet is read (the filter reaches the Parquet scan).
    """
    if sheet is not None:
        cells = cells.where(F.col("sheet") == sheet)
    data = cells.where(F.col("row_no") >= 1).select(
        folder_of("workbook_path").alias("sprint_id"),
        "sheet",
        (F.col("row_no") - 1).alias("row_pos"),
        "col_no",
        "kind",
        "value",
    )
    return data.join(sheet_headers(cells), ["sprint_id", "sheet", "col_no"], "left").select(
        "sprint_id", "sheet", "row_pos", "col_no", "header", "kind", "value"
    )
