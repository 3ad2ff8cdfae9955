"""stratus: keyed daily weather series on Spark.

Ingests landed weather-service responses into a typed raw table, derives the
daily feature model and four marts (monthly anomalies, rain streaks, monthly
temperature trend, wind comfort), checks them, keeps type-2 history snapshots
and answers dashboard queries.  Everything is a lazy DataFrame plan; only tiny
control values ever reach the driver.

Layout:

* ``functions``  -- column expressions (season, comfort score, exact rounding, ...)
* ``sources``    -- table schemas, readers, catalog tables, payload
                    decoding and the HTTP fetch
* ``operators``  -- DataFrame -> DataFrame building blocks (features, percentiles,
                    anomalies, streaks, trends, checks, snapshots, forecast, ...)
* ``plans``      -- runnable jobs of the form ``job(spark, data_dir)``
* ``streaming``  -- Structured Streaming forms of the refresh jobs
"""

__version__ = "0.1.0"
