"""kenshin: Spark jobs that turn health checkup, guidance and claim feeds into
validated XML submissions, and that check submissions received from others.

Subpackages:

* ``functions``  -- column expressions: trimming, integer/number/date parsing,
  field tests, XML text helpers.
* ``sources``    -- table readers, delivered CSV files, XML documents, ZIP archives.
* ``operators``  -- validity rules, lookups, the rule-driven mapper, renderers,
  XSD validation, submission totals.
* ``sinks``      -- named XML files, JSON snapshots, ZIP packaging.
* ``plans``      -- the jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  -- restartable incremental ingest and keyed upserts.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
