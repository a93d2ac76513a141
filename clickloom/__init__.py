"""clickloom: clickstream and app-log analytics on Spark.

The package turns a shop's action table and its mobile app logs into
sessions, samples, category rankings and typed event tables. Every job is a
plain ``DataFrame -> DataFrame`` function (or a writer around one), so the
same code serves batch reads, Structured Streaming and SQL users.

Subpackages:

* ``functions``  column expressions: log-line checks, time parsing, JSON.
* ``operators``  table-level jobs: sessions, sampling, categories, logs,
  time reports.
* ``sources``    bound table scans and sinks (managed tables, day partitions,
  sequence-file archives, message topics).
* ``streaming``  the in-flight log collector and the landing job.
* ``plans``      end-to-end reports that chain the operators.
"""

__all__ = ["schemas"]
