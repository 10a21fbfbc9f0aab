"""The named jobs. Each public job is a function of ``(spark, source_dir)`` that reads
the landed tables under ``source_dir`` and returns a DataFrame."""
