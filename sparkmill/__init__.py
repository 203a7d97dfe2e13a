"""sparkmill: batch and streaming analytics jobs built on Spark DataFrames.

The library turns raw text inputs (book lines, integer and salary files,
2-D point files, rating exports and network-connection captures) into
cleaned tables, aggregates, rankings, clusters and fitted models.

Layout:

* ``functions``  column expressions shared by the jobs (validation, tokens,
  key hashing);
* ``sources``    readers and writers (text, gzip, CSV, key/value text,
  versioned tables);
* ``operators``  reusable DataFrame operators (aggregates, ranking,
  k-means, evaluation metrics, recommender and classifier fitting);
* ``plans``      the jobs themselves, each a function of
  ``(spark, data_dir)`` over Parquet tables named ``<table>.parquet``;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
