"""Batch jobs over a folder of tables, one per published result.

Every job takes ``(spark, tables_dir)`` plus keyword settings and returns a
DataFrame without running it; the caller writes or collects it.
"""
