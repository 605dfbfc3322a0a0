"""Batch reports and jobs over the campaign tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an ``output_dir``, and
scoring jobs take a ``model_dir``, which defaults to ``data_dir``. Where a result can be expressed in plain SQL,
``sql/`` contains the equivalent query under the same name.
"""
