"""snowform: turn paged, nested user-profile records into a keyed, validated
snowflake schema with Spark.

The package is organised by role:

* ``sources``   - readers for the landed archive, the raw response feed, CSV
                  exports and the paged HTTP source.
* ``functions`` - column expressions (sequence numbers, date cutting, typed
                  casts, text rules).
* ``operators`` - DataFrame-to-DataFrame building blocks: first-seen keys and
                  dense ids, null-safe lookups, integrity checks, sketches.
* ``plans``     - whole jobs built from the operators: table builders, the
                  normaliser, analytics over the archive and the feed,
                  publishing jobs.
* ``sinks``     - CSV, Parquet and JDBC writers that replace a table set as a
                  whole.
* ``streaming`` - Structured Streaming versions of landing, staging,
                  normalising and monitoring.
"""

__version__ = "0.1.0"
