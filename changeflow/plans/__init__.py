"""Batch jobs over stored record logs; each takes ``(spark, tables_dir)``."""
