"""Recent-form analytics for football match feeds, built on Spark DataFrames.

The library reads provider feeds (raw fetch responses) and flat match-record
tables, keeps stored feeds fresh, reduces delivered match versions to the
current state of each match, and computes form tables: each team's results and
goals over its latest home and away matches, combined into a ranking. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans it and the work scales with the cluster.

Modules:

* ``formtable.sources``   -- table readers, the declared feed schema, payload
  decoding, JSON feed files and the partitioned feed sink.
* ``formtable.functions`` -- column expressions: kick-off parsing, outcome
  codes, points percentages.
* ``formtable.operators`` -- relational building blocks: current versions,
  appearances, recency cuts, venue and overall form, standings, statistics,
  data-quality checks, snapshots, ratings.
* ``formtable.plans``     -- complete jobs over a folder of tables, one
  function per report, each taking ``(spark, tables_dir)``.
* ``formtable.streaming`` -- Structured Streaming versions of the upkeep jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
