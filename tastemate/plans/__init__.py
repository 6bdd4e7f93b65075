"""Predefined queries over the rating service's tables.

Every public function in a topic module takes ``(spark, data_dir)`` and returns a DataFrame. Options
are keyword arguments. If a query writes output and no path is given, it uses a new directory under
``spark.checkpoint.dir``. The ``<topic>_sql`` module provides the equivalent DuckDB SQL for the tests.
"""
