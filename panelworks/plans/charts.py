"""The data behind the study's charts, in one table with labels and the order of bars and slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.plans.border_panel import border_effect_by_country
from panelworks.plans.region_panel import (
    TERCILE_LABELS,
    category_shares,
    dose_response,
    period_totals,
    pre_post_split,
)

# Slices of the category chart; other categories follow by name.
DISORDER_ORDER = [
    "Organized violence", "Strategic activity", "Civil unrest", "Organized violence; Civil unrest",
]


def level(column: str, levels: list[str]) -> Column:
    """Place of a value in a declared order; values that it leaves out come last."""
    place = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(column))
    return F.when(place > 0, place).otherwise(len(levels) + 1)


def bars(
    rows: DataFrame, chart: str, category: str, value: str, order: list[Column],
    series: str | None = None, label: Column | None = None,
) -> DataFrame:
    """One chart's rows, numbered from 1 in the given order.  A chart has few rows by nature."""
    none = F.lit(None).cast("string")
    return rows.select(
        F.lit(chart).alias("chart"),
        F.row_number().over(Window.partitionBy(F.lit(chart)).orderBy(*order)).alias("position"),
        F.col(category).cast("string").alias("category"),
        (none if series is None else F.col(series)).alias("series"),
        F.col(value).cast("double").alias("value"),
        (none if label is None else label).alias("label"),
    )


def chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (chart, position, category, series, value, label) of all five charts."""
    p = F.col("p_value")
    p_label = F.when(p < 0.0001, "p<0.0001").when(p.isNotNull(), F.format_string("p=%.4f", p))
    charts = [
        bars(period_totals(spark, folder), "time_trend", "year", "events", [F.col("year")]),
        bars(pre_post_split(spark, folder), "pre_post", "group", "value", [F.col("group")], label=F.col("label")),
        bars(
            category_shares(spark, folder), "disorder_type", "disorder_type", "pct",
            [level("disorder_type", DISORDER_ORDER), F.col("disorder_type")], label=F.col("label"),
        ),
        bars(
            dose_response(spark, folder), "gold_tercile", "gold_tercile", "mean_events",
            [level("gold_tercile", TERCILE_LABELS), F.col("period").desc()], series="period",
        ),
        bars(
            border_effect_by_country(spark, folder), "border_effect", "country", "coefficient",
            [F.col("country")], label=p_label,
        ),
    ]
    table = charts[0]
    for chart in charts[1:]:
        table = table.unionByName(chart)
    return table
