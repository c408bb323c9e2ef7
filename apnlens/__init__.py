"""apnlens: snapshot ingestion and access-controlled reporting for telecom subscriber data.

The package is a set of DataFrame functions, grouped by role:

* ``sources``   - landing-folder listings, numbered CSV lines, Parquet and JDBC tables.
* ``sinks``     - table replacement, idempotent appends, BOM-prefixed CSV exports, JDBC loads.
* ``functions`` - column expressions: feed schema, CSV tokenising, report criteria.
* ``operators`` - DataFrame-to-DataFrame building blocks (records, entitlements, matching).
* ``plans``     - whole jobs that read named tables from a folder and return a DataFrame.
* ``streaming`` - Structured Streaming jobs (refresh, arrival log, login and request audits).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
