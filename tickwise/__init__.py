"""tickwise: daily market forecasting and forecast auditing on Spark.

Every dataset is one long DataFrame keyed by ticker and trade date, so all
tickers are processed at once by Spark instead of in a per-ticker loop.

Packages:

* ``sources``   -- scans of the landed tables, the bar snapshot, index
  series, fundamentals, run universes, and the append-only logs.
* ``functions`` -- Column helpers (UTC dates, business days, rolling means
  that stay NULL until their window is full, rounding, labels).
* ``operators`` -- DataFrame -> DataFrame steps: features, labels, the
  per-ticker random forest, scoring, auditing and reports.
* ``plans``     -- the jobs, each a function of ``(spark, folder)`` that
  reads the named tables from ``folder`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
