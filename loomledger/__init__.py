"""Order and garment-stock analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers that turn landed inputs (order-feed fetches, CSV
  uploads, pulled sheet grids, fetched product pages) into typed rows.
* ``functions`` -- small Column helpers shared by every job.
* ``operators`` -- DataFrame-to-DataFrame jobs: snapshots, reports, matching,
  imports and the stock ledger.
* ``plans``     -- runnable jobs of ``(spark, folder)`` that read the tables in
  a folder and compose the operators.
* ``streaming`` -- Structured Streaming versions of the sync and import jobs.
"""

__version__ = "0.1.0"
