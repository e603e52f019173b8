"""Listing analytics on Apache Spark.

The package takes raw residential listing tables through profiling, trimming,
segment reports, change-feed merges, feed ingestion, feature preparation and
price models.  Everything is expressed as DataFrame transformations and
``pyspark.ml`` stages so that the work is planned by Catalyst and runs on the
executors; only scalars and small summaries come back to the driver.

Layout:

* ``sources``   - readers for the listing tables and the brokers' CSV feed.
* ``functions`` - column expressions (missing values, text keys, labels, CSV fields).
* ``operators`` - reusable DataFrame operators (quantiles, medians, profiling,
  imputation, change merging, encoding, models, metrics).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over the change feed and the feed files.
"""

__version__ = "0.1.0"
