"""Batch jobs.  Each public job takes ``(spark, source_dir)`` plus options."""
