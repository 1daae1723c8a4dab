"""Jobs: each reads the CI tables of one folder and returns a result DataFrame.

Every job takes ``(spark, tables_dir)`` and composes operators from
:mod:`runwright.operators`, :mod:`runwright.sources` and
:mod:`runwright.streaming`.  No job gathers its rows into one process.
"""
