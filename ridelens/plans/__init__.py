"""Jobs over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the Parquet tables ``ride_bookings``, ``zone_gazetteer``
and ``geocode_candidates``. Where a job's result can be stated in SQL, the
module keeps that SQL beside it as a constant named for what it computes;
the tests run it on DuckDB over the same tables and compare.
"""
