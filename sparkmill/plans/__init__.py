"""The jobs.  Each public job is a function of ``(spark, data_dir)`` that
reads the Parquet tables ``<table>.parquet`` of ``data_dir`` and returns a
DataFrame.  Jobs that also write (tables, quarantines, text output) put
their files in a fresh run folder under the session's shared checkpoint
folder unless given an ``out_dir``.  Module-level ``*_SQL`` constants state
what a job returns as plain SQL over the same tables; the tests compare
the two."""
