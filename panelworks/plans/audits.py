"""Audits of the event log: how its counts grew over time, and where it disagrees with the distance log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelworks.functions.names import canonicalize
from panelworks.plans.events import first_codings
from panelworks.sources.tables import read_table

# Countries of the distance log, as both logs spell them.
LOGGED_COUNTRIES = ["Aramesh", "Belloria", "Corvanda"]
COMPARED_FIELDS = ["country", "admin1", "year", "disorder_type", "fatalities"]


def utc_year(timestamp: str) -> Column:
    """Calendar year in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(timestamp) / F.lit(86400))
    return F.year(F.date_from_unix_date(days.cast("int")))


def revisions_of(events: DataFrame) -> DataFrame:
    """Events and fatalities per country and year in every year-end state of the log.

    A state holds the rows ingested up to the end of its year, and counts per
    event id the coding with the lowest ``row_order``.  Instead of building
    every state, each event adds to a cell in the state where a coding takes
    over and is taken off where the next one replaces it; running sums of
    these changes give the counts.  Codings are reduced to one for each event
    and ingestion year before anything is ordered.
    """
    coding = F.struct("row_order", "country", "year", "fatalities")
    yearly = (
        events.withColumn("state", utc_year("ingested_at"))
        .groupBy("event_id_cnty", "state")
        .agg(F.min(coding).alias("coding"))
    )
    history = Window.partitionBy("event_id_cnty").orderBy("state")
    valid = yearly.withColumn("best", F.min("coding").over(history)).withColumn("before", F.lag("best").over(history))
    changed = valid.where("before is null or before.row_order > best.row_order")

    def change(side: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{side}.country").alias("country"),
            F.col(f"{side}.year").alias("year"),
            F.lit(sign).alias("events"),
            (sign * F.coalesce(f"{side}.fatalities", F.lit(0))).alias("fatalities"),
        )

    changes = (
        changed.select("state", F.explode(F.array(change("best", 1), change("before", -1))).alias("c"))
        .select("state", "c.*")
        .where("country is not null")
        .groupBy("country", "year", "state")
        .agg(F.sum("events").alias("events"), F.sum("fatalities").alias("fatalities"))
    )
    cell = Window.partitionBy("country", "year").orderBy("state")
    last = events.agg(F.max(utc_year("ingested_at")).alias("last"))
    return (
        changes.select(
            "country", "year", "state",
            F.sum("events").over(cell).alias("events"),
            F.sum("fatalities").over(cell).alias("fatalities"),
            F.lead("state").over(cell).alias("next"),
        )
        .where("events > 0")
        .join(F.broadcast(last))  # one row
        .select(
            "country", "year",
            F.explode(F.sequence("state", F.coalesce(F.col("next") - 1, "last"))).alias("state_year"),
            "events", "fatalities",
        )
    )


def count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions_of(read_table(spark, folder, "conflict_events"))


def final_counts(revisions: DataFrame, state_year: int = 2025) -> DataFrame:
    """Events of every country and year as known at the end of ``state_year``, and as expected in the end.

    ``revisions`` are the counts of :func:`revisions_of`.  Growth from one age
    of a year to the next is that of the country's earlier years; the known
    events are multiplied by the growth of every age still to come.
    ``arrived`` are the events in the last state of the log.
    """
    counts = revisions.select("country", "year", "state_year", "events", (F.col("state_year") - F.col("year")).alias("age"))
    past = counts.where(F.col("state_year") <= state_year)
    # A count is the older one of its age, and the younger one of the age before.
    growth = (
        past.select("country", F.explode(F.array(
            F.struct((F.col("age") - 1).alias("age"), F.col("events").alias("after"), F.lit(0).alias("before")),
            F.struct("age", F.lit(0).alias("after"), F.when(F.col("state_year") < state_year, F.col("events")).otherwise(0).alias("before")),
        )).alias("g"))
        .select("country", "g.*").groupBy("country", "age")
        .agg((F.sum("after") / F.nullif(F.sum("before"), F.lit(0))).alias("growth"))
        .where("growth is not null")
    )
    known = past.where((F.col("state_year") == state_year) & (F.col("year") <= state_year)).withColumnRenamed("events", "known")
    ahead = (known["country"] == growth["country"]) & (growth["age"] >= known["age"])
    expected = (
        known.join(growth, ahead, "left")
        .groupBy(known["country"], "year", "known").agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("factor"))
    )
    last = revisions.groupBy("country", "year").agg(F.max_by("events", "state_year").alias("arrived"), F.max("state_year").alias("state"))
    last = last.join(F.broadcast(revisions.agg(F.max("state_year").alias("state"))), "state").drop("state")
    return expected.join(last, ["country", "year"], "left").select(
        "country", "year", "known", (F.col("known") * F.col("factor")).alias("expected"),
        F.coalesce("arrived", F.lit(0)).cast("long").alias("arrived"),
    )


def expected_final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's yearly events at the end of 2025, with those still to be reported."""
    return final_counts(count_revisions(spark, folder))


def log_differences(raw: DataFrame, measured: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every event and field on which the raw log and the distance log differ.

    Spelling variants of a region are no difference, and two nulls agree.  An
    event that only one log has gives one row, with its id on that side.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        named = canonicalize(rows, aliases, "admin1", "region").drop("admin1").withColumnRenamed("region", "admin1")
        values = F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED_FIELDS])
        return named.select("event_id_cnty", values.alias(name))

    codings = raw.where(F.col("country").isin(LOGGED_COUNTRIES)).select(
        "event_id_cnty", "row_order", *COMPARED_FIELDS
    )
    both = side(first_codings(codings), "raw").join(side(measured, "measured"), "event_id_cnty", "full")

    def pair(field: str, raw_value: Column, distance_value: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"), raw_value.alias("raw_value"), distance_value.alias("distance_value")
        )

    event = F.col("event_id_cnty")
    missing = F.col("raw").isNull() | F.col("measured").isNull()
    one_sided = pair(
        "event_id_cnty", F.when(F.col("raw").isNotNull(), event), F.when(F.col("measured").isNotNull(), event)
    )
    fields = F.array(*[pair(c, F.col(f"raw.{c}"), F.col(f"measured.{c}")) for c in COMPARED_FIELDS])
    differing = F.filter(fields, lambda p: ~p["raw_value"].eqNullSafe(p["distance_value"]))
    return both.select(
        "event_id_cnty", F.explode(F.when(missing, F.array(one_sided)).otherwise(differing)).alias("d")
    ).select("event_id_cnty", "d.*")


def reconcile_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    return log_differences(
        read_table(spark, folder, "conflict_events"),
        read_table(spark, folder, "distance_events"),
        read_table(spark, folder, "region_aliases"),
    )


COUNT_REVISIONS_SQL = """
WITH e AS (SELECT *, year(ingested_at AT TIME ZONE 'UTC') AS arrived FROM conflict_events),
states AS (SELECT unnest(range(min(arrived), max(arrived) + 1)) AS state_year FROM e),
kept AS (
  SELECT s.state_year, e.country, e.year, e.fatalities FROM states s JOIN e ON e.arrived <= s.state_year
  QUALIFY row_number() OVER (PARTITION BY s.state_year, e.event_id_cnty ORDER BY e.row_order) = 1
)
SELECT country, year, CAST(state_year AS INTEGER) AS state_year, CAST(count(*) AS BIGINT) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities
FROM kept GROUP BY ALL
"""

FINAL_COUNTS_SQL = f"""
WITH c AS ({COUNT_REVISIONS_SQL}),
ages AS (SELECT unnest(range(0, 200)) AS age),
g AS (
  SELECT n.country, a.age,
         sum(CASE WHEN c.state_year = c.year + a.age + 1 AND c.state_year <= 2025 THEN c.events END) AS after,
         sum(CASE WHEN c.state_year = c.year + a.age AND c.state_year <= 2024 THEN c.events END) AS before
  FROM (SELECT DISTINCT country FROM c) n CROSS JOIN ages a JOIN c ON c.country = n.country GROUP BY ALL
)
SELECT k.country, k.year, k.events AS known,
       k.events * (SELECT product(CASE WHEN coalesce(g.before, 0) = 0 THEN 1 ELSE coalesce(g.after, 0) / g.before END)
                   FROM g WHERE g.country = k.country AND g.age >= 2025 - k.year) AS expected,
       coalesce((SELECT l.events FROM c l WHERE l.country = k.country AND l.year = k.year
                 AND l.state_year = (SELECT max(state_year) FROM c)), 0) AS arrived
FROM c k WHERE k.state_year = 2025 AND k.year <= 2025
"""

LOG_DIFFERENCES_SQL = """
WITH r AS (
  SELECT k.event_id_cnty, k.country, coalesce(a.canonical, k.admin1) AS admin1, k.year, k.disorder_type, k.fatalities
  FROM (SELECT * FROM conflict_events WHERE country IN ('Aramesh', 'Belloria', 'Corvanda')
        QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY row_order) = 1) k
  LEFT JOIN region_aliases a ON k.admin1 = a.variant
), d AS (
  SELECT e.* REPLACE (coalesce(a.canonical, e.admin1) AS admin1)
  FROM distance_events e LEFT JOIN region_aliases a ON e.admin1 = a.variant
), matched AS (SELECT r, d FROM r JOIN d ON r.event_id_cnty = d.event_id_cnty), fields AS (
  SELECT r.event_id_cnty, 'country' AS field, r.country AS raw_value, d.country AS distance_value FROM matched
  UNION ALL SELECT r.event_id_cnty, 'admin1', r.admin1, d.admin1 FROM matched
  UNION ALL SELECT r.event_id_cnty, 'year', CAST(r.year AS VARCHAR), CAST(d.year AS VARCHAR) FROM matched
  UNION ALL SELECT r.event_id_cnty, 'disorder_type', r.disorder_type, d.disorder_type FROM matched
  UNION ALL SELECT r.event_id_cnty, 'fatalities', CAST(r.fatalities AS VARCHAR), CAST(d.fatalities AS VARCHAR)
  FROM matched
)
SELECT * FROM fields WHERE raw_value IS DISTINCT FROM distance_value
UNION ALL SELECT event_id_cnty, 'event_id_cnty', event_id_cnty, NULL FROM r ANTI JOIN d USING (event_id_cnty)
UNION ALL SELECT event_id_cnty, 'event_id_cnty', NULL, event_id_cnty FROM d ANTI JOIN r USING (event_id_cnty)
"""
