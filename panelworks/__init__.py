"""panelworks: panel analytics for large event logs on Apache Spark.

The library turns a raw, duplicated event log into clean events, balanced
unit-by-period panels with covariates, and estimates how outcomes change
around a break date with two-way fixed-effects, Poisson and pooled models,
clustered and robust standard errors, placebo tests, dose-response tables and
a cluster bootstrap.  Every step that grows with the data runs as Spark
DataFrame work; only small moment matrices are solved on the driver.

Subpackages:

* ``sources``   - table readers with declared schemas, the positional sheet
                  reader, and CSV input and export.
* ``functions`` - column expressions (name recoding, number parsing, labels,
                  map projection) and small numeric helpers (p-values).
* ``operators`` - reusable DataFrame operators: first-row de-duplication,
                  panel grids, distributed ranking, fixed-effects and Poisson
                  estimators, pooled OLS, bootstrap, border distance.
* ``plans``     - the study's jobs assembled from operators, each a function
                  of (spark, data folder) returning a DataFrame.
* ``streaming`` - incremental versions of the event counts and the clean
                  event table, restartable from checkpoints.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
