"""Jobs over a folder of tables: each public job takes ``(spark, source_dir)`` and returns a DataFrame."""
