"""forgepulse: Spark-native analytics over code-hosting activity archives.

Hourly gzip JSON-lines archives of public activity events are staged as raw
(bronze) records, parsed into a typed, de-duplicated event table (silver) and
summarised into gold counters, leaderboards and dashboard datasets.  Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the work; only the
storage helpers in :mod:`forgepulse.plans.store` touch the file system.
"""

__version__ = "0.1.0"
