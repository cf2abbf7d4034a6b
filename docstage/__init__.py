"""docstage: turn landed, loosely typed JSON API pages into clean staging tables on Spark.

Layers:

* ``functions``  - column expressions for JSON values, value coercion and dates.
* ``sources``    - readers for the landed page log and the staging tables.
* ``operators``  - DataFrame -> DataFrame jobs: flattening, key checks, versions.
* ``sinks``      - atomic, append-only staging tables.
* ``plans``      - end-to-end jobs over whole tables (loads, audits, reports).
* ``streaming``  - the same loads as Structured Streaming jobs.
"""

__version__ = "0.1.0"
