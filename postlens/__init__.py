"""postlens: profile, rank and forecast social-media posts with Spark.

The package is organised the way a Spark job is assembled:

* ``functions``  column expressions shared by every job (token cleaning,
  rate normalisation, label lookups, display formatting);
* ``sources``    readers that turn raw deliveries and CSV exports into typed
  post tables;
* ``operators``  DataFrame -> DataFrame building blocks (profiles, rankings,
  baselines, advice rules, forecasting models, sketches);
* ``plans``      batch jobs of ``(spark, data_dir)`` that read the tables,
  compose operators and write their side tables;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
