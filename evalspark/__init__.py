"""evalspark: Spark jobs for language-model evaluation and batch-inference data.

The package turns tables of evaluation scores, queued prompts, raw endpoint
replies and written run reports into reports and data-quality verdicts, using
the DataFrame, SQL and Structured Streaming APIs only.

Layout:

* ``sources``   -- typed table readers, CSV reader and report sinks.
* ``functions`` -- column expressions (text helpers, JSON paths, the
  server-sent-event fold).
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, joins,
  statistics, reply classification, data-quality rules).
* ``plans``     -- whole jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["config", "schemas"]
