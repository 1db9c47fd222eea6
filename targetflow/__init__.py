"""Sales-target planning analytics on Spark.

The package labels data with a 13-period fiscal calendar, promotes uploaded
targets into the published table (pricing volumes and splitting the shared
customer), merges workflow state (submissions, generation runs) in batches,
and reports on readiness, activity, milestones and generated files.

Layout:

* ``sources``   – table schemas, readers and writers.
* ``functions`` – reusable column expressions and skew-safe ranking helpers.
* ``operators`` – pure ``DataFrame -> DataFrame`` business operators.
* ``plans``     – runnable jobs over a folder of tables, plus SQL cross-checks.
* ``streaming`` – incremental ingest and continuously maintained aggregates.
"""

__version__ = "0.1.0"
