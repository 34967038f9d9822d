"""latewing: flight on-time analytics on Spark DataFrames and Spark ML.

The package ingests raw on-time flight rows, enriches them with airport
coordinates and daily station weather, profiles delay patterns, trains and
evaluates delay classifiers, and scores whole tables of trip requests with a
delay probability, a risk band and an explanation.

Layout:

* ``functions``  -- Column expressions (parsing, geometry, seeded hashes).
* ``sources``    -- readers and writers for flight files, airports, forecasts.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs over a folder of input tables.
* ``streaming``  -- the continuous trip-request scorer.
"""

__version__ = "0.1.0"
