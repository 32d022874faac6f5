"""cragcast: climbing-location catalogue and hourly forecasts on Spark.

The package turns a nested catalogue of crags (crag -> sector -> route) and
stored hourly forecast responses into cleaned route and weather tables,
validates them with declarative check suites, loads a star schema keyed on a
rounded coordinate, and answers trip-planning questions such as which crags
have the best climbing weather each day.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (grades, coordinates,
  sentinels, time, fingerprints).
* ``operators``  -- generic ``DataFrame -> DataFrame`` operators (nested
  flattening, latest-per-key, dense keys, skew-aware joins, check engine).
* ``sources``    -- table, JSON-document, snapshot and forecast-service I/O.
* ``plans``      -- the batch jobs, one function per job taking
  ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming versions of the merge jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
