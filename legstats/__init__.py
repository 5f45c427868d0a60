"""legstats: Spark-native analytics for flight-leg traffic tables.

The library reads the regulator's leg records (CSV deliveries or Parquet),
samples and cleans them, stores them as Parquet and answers traffic questions
about carriers, routes, airports, cargo, seasons and data quality.  Every
operator is a DataFrame transformation built from Spark's own functions, so
Catalyst plans it and the work stays distributed.

Layout:

* ``legstats.schema``     -- column names and the leg table schema
* ``legstats.functions``  -- column expressions (shares, labels, normalisation)
* ``legstats.operators``  -- generic DataFrame operators (cleaning, ranking,
  sketches, graph iterations, revision merges)
* ``legstats.sources``    -- readers and writers (CSV trees, Parquet stores,
  incremental and partitioned loads)
* ``legstats.plans``      -- the analyses, each a ``DataFrame -> DataFrame``
* ``legstats.streaming``  -- Structured Streaming jobs
* ``legstats.pipeline``   -- storing jobs: the cleaning ETL, reuse-or-build,
  partitioned and incremental stores, the validation split
* ``legstats.jobs``       -- runnable jobs taking ``(spark, tables_root)``
* ``legstats.session``    -- session settings sized for an input
"""

__version__ = "0.1.0"
