"""Table migration and reconciliation on Apache Spark.

The package moves tables, views and functions from a legacy catalog to a new
one and checks that source and target agree.  Every planning, copying and
checking step is a Spark job over DataFrames; only catalog reads and DDL go
through the Spark driver.

Sub-packages:

* ``sources``   - declared schemas of the raw inputs, readers and idempotent loaders.
* ``functions`` - reusable column expressions (names, paths, SQL text rewriting).
* ``plans``     - read-only analyses that turn inventories, listings and logs into plans.
* ``operators`` - jobs that write or verify tables: copies, registration, views,
  functions, comparisons and whole-schema runs.
* ``streaming`` - Structured Streaming jobs over listings, job exports and status logs.
"""

__version__ = "0.1.0"
