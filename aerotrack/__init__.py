"""aerotrack: turn aircraft position reports into departures, arrivals and flights on Spark.

The package is organised by role:

* ``functions`` - Column expressions (great-circle distance, hour keys, facility ids).
* ``sources``   - readers and writers for the landed and stored tables.
* ``operators`` - DataFrame -> DataFrame building blocks (track neighbours, movement
  rules, radius join, as-of pairing, flight assembly, quality checks).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of ingest and movement detection.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
