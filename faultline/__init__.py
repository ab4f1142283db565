"""Rare-event (fault) detection on time-stamped sensor readings, on Spark.

Sub-packages:

* ``sources``   - reading and checking the sensor tables, the submission sink
* ``functions`` - column expressions (clipped logs, flags, dates)
* ``operators`` - DataFrame operators: row, daily and trailing features,
  profiles, sketches, folds, metrics and boosted-tree training
* ``plans``     - jobs over a folder of tables, end-to-end scoring
* ``streaming`` - Structured Streaming versions of ingestion, features,
  daily statistics, alerts and scoring
"""
