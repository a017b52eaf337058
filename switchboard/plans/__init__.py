"""Ready-made jobs. Each takes ``(spark, tables_dir, **options)`` and returns a DataFrame.

``tables_dir`` is the folder holding the stored tables (see
:mod:`switchboard.sources.tables`). Options have the documented defaults.
"""
