"""Positional spreadsheet rows.

A sheet with multi-line headers is stored as ``row_no`` plus text cells
``c01`` .. ``cNN`` addressed by position.  The reader checks the width before
anything else, because a shifted column would silently move every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def positional_rows(
    sheet: DataFrame, value_columns: int, header_rows: int, row_column: str = "row_no"
) -> DataFrame:
    """Rows after the header rows; fails unless the sheet has exactly ``value_columns`` cells per row."""
    cells = [c for c in sheet.columns if c != row_column]
    if len(cells) != value_columns:
        raise ValueError(
            f"sheet has {len(cells)} value columns, expected {value_columns}"
        )
    return sheet.filter(F.col(row_column) > F.lit(header_rows))


def cell_name(position: int) -> str:
    """Column name of the 1-based cell position (1 -> 'c01')."""
    return f"c{position:02d}"
