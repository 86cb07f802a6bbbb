"""Number parsing, model columns and chart labels as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits and at most one point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c: str | Column) -> Column:
    """Text cell as a double: spaces trimmed, then a plain decimal or null.

    Comma decimals, markers such as ``n/d`` or ``-`` and empty cells give
    null instead of failing the job.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def log_plus_one(c: str | Column) -> Column:
    """Natural log of a count plus one."""
    return F.log1p(_col(c).cast("double"))


def post_indicator(time: str | Column, break_period: int) -> Column:
    """1 from the break period onward (inclusive), else 0; null stays null."""
    return (_col(time) >= F.lit(break_period)).cast("int")


def interact(c: str | Column, post: str | Column) -> Column:
    """Covariate times a 0/1 indicator, as a double; a null factor gives null."""
    return _col(c).cast("double") * _col(post).cast("double")


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even."""
    return F.bround(_col(c), digits)


def percent_label(pct: str | Column) -> Column:
    """Percent as text without a trailing ``.0``, followed by ``%``: 67.0 -> '67%'."""
    text = F.regexp_replace(_col(pct).cast("string"), r"\.0$", "")
    return F.concat(text, F.lit("%"))


def share_label(group: str | Column, pct: str | Column) -> Column:
    """Chart label: group, a line feed, then the percent with one decimal."""
    return F.when(
        _col(pct).isNotNull(),
        F.format_string("%s\n(%.1f%%)", _col(group), _col(pct)),
    )
