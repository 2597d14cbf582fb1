"""shelfwise: retail sales analytics on Spark.

The package turns a landed weekly sales table into the numbers a sales
dashboard shows (KPI cards with month-over-month and year-over-year change,
leaders, trends, cumulative and stacked charts, distributions, correlations,
CSV export) and runs the modelling workflow behind its what-if forecast
(feature preparation, five regressors and five classifiers, comparison,
saving and scoring).  Every job is a Spark DataFrame plan: fact rows stay on
the executors and only small, size-bounded tables are broadcast.

Layout:

* ``functions`` - column expressions (date parsing, periods, percent change)
* ``sources``   - table readers, CSV line ingest and CSV export
* ``operators`` - DataFrame operators (view selection, aggregation, KPIs,
  rankings, distributions, distributed row numbering and quantiles)
* ``ml``        - features, estimators, evaluation and the saved model bundle
* ``plans``     - the jobs: each takes a table folder and returns a DataFrame
* ``streaming`` - Structured Streaming versions of the ingest and live totals
"""

__version__ = "0.1.0"
