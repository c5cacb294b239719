"""Address-to-account outage status enrichment on Spark.

The library links a street-address master to utility premises and keeps each
premise's outage status current.  Remote lookups are captured as reply tables
(``premise_responses`` and ``status_responses``); everything downstream of a
capture is a deterministic Spark plan of joins, aggregations and windows:

* ``functions``  -- column expressions: lookup keys, text cleaning, reply parsing
* ``operators``  -- DataFrame -> DataFrame steps: numbering, matching, updates
* ``plans``      -- the three end-to-end runs: discovery, refresh and seed scan
* ``sources``    -- readers, table writers and the distributed fetch job
* ``streaming``  -- the same state kept current from streams of replies
* ``jobs``       -- one ``(spark, tables_dir)`` entry point per report or run
"""

__version__ = "0.1.0"
