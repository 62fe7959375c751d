"""Jobs: each takes ``(spark, data_root)`` and returns a lazy DataFrame."""
