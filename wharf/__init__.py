"""wharf: publish item snapshots into workspaces, and analyse the change feed,
the published state and the deploy runs around it, as Spark jobs.

Subpackages:

* ``sources``   -- declared table schemas, readers, and the release sink.
* ``functions`` -- column expressions shared by the jobs (text, time, JSON).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (scope,
  settings, deploy, change feed, graph, similarity, sketches, ...).
* ``plans``     -- the named jobs: each takes ``(spark, base_dir)``, reads
  the tables below ``base_dir`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the change feed and runs.
"""

__version__ = "0.1.0"
