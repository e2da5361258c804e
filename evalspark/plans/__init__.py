"""Whole jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``. Jobs that also write (reports, stores, streaming results)
write under the shared work folder (see :mod:`evalspark.config`) and return
what they wrote.
"""
