"""earlyalert: early-warning analytics for distance-learning courses on Apache Spark.

The package turns raw course extracts (enrolments, registrations, daily click
records, assessment submissions) into first-four-week feature tables, samples
and splits them, encodes and rebalances them, trains classifiers and density
clusters, and evaluates exported risk scores.  Every step is a Spark
DataFrame plan; only small vocabularies, statistics and model parameters ever
reach the Spark driver.

Layout:

* ``sources``   typed reads of the course extracts, ingest with quarantine, writers
* ``functions`` column expressions (labels, day arithmetic, seeded uniform draws)
* ``operators`` reusable distributed operators (exact ranking, sampling, splits,
  encoders, metrics, nearest neighbours, SMOTE, DBSCAN, a data-parallel MLP)
* ``plans``     the feature tables, data checks, score evaluations and model workflows
* ``streaming`` Structured Streaming jobs over the click log
* ``jobs``      one ``(spark, data_dir)`` entry point per named job
"""

__version__ = "0.1.0"
