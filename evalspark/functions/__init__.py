"""Column expressions: text helpers, JSON paths and the server-sent-event fold.

All of them are built from ``pyspark.sql.functions``, so they run in the JVM
inside whole-stage code generation; none ships rows to Python.
"""
