"""Structured Streaming jobs over append-only file sources.

Each job takes ``(spark, data_dir, output_dir)``, processes the available data and returns its stored result. When
restarted with the same ``output_dir``, it resumes from its checkpoint. Late rows are never dropped.
"""
