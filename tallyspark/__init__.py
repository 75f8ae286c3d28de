"""Sales-feed warehouse jobs on Spark.

The package turns till exports (CSV) into a typed, validated sales fact:
land the files as text, type each field, keep the latest row per invoice,
drop invalid rows, gate whole batches, merge them into the fact with a
per-column update policy, and keep an audit log and run summaries.

Sub-packages:

* ``functions`` -- column-level parsing and normalisation rules.
* ``operators`` -- DataFrame-to-DataFrame steps (typing, dedup, checks,
  merge, metrics, profiles, audit-log reports).
* ``sources``   -- CSV feeds, versioned table storage, JDBC.
* ``plans``     -- whole jobs: staging of all batches, batch replay,
  ingest, end-to-end runs.
* ``streaming`` -- the same jobs on Structured Streaming.
"""

__all__ = ["schema"]
