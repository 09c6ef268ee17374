"""tablewright: validated loads, set-based changes, history, snapshots and
reports over related tables, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared raw schemas, validated reads, the table warehouse
* ``functions`` -- Column expressions (text keys, patterns, dates, money)
* ``operators`` -- reusable table operators (checks, identity, changes,
  versions, snapshots, layouts, profiles)
* ``plans``     -- the domain pipelines built from them
* ``streaming`` -- Structured Streaming jobs over the arrival-ordered feeds
"""

__version__ = "0.1.0"
