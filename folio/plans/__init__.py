"""End-to-end jobs over a folder of tables.

Each public function takes ``(spark, root)`` -- a session and the folder that holds
the ``<table>.parquet`` inputs -- plus keyword parameters, and returns a lazy
DataFrame.  Modules also carry equivalent SQL constants (DuckDB dialect, over the
same tables registered as views) that state what a job returns; the test-suite
compares the two.
"""
