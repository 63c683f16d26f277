"""commitpulse: commit-activity analytics on Apache Spark.

The library turns account lookback requests into commit records enriched
with repository metadata, deduplicates a keyed commit log by first or latest
arrival, and keeps committer and author metrics current, in batch and with
Structured Streaming.

Modules:

* ``functions``  column expressions (strict JSON, intervals, report text)
* ``sources``    tables, keyed logs, request files, quarantine and update sinks
* ``operators``  DataFrame -> DataFrame building blocks (decode, dedup, metrics)
* ``plans``      whole batch jobs composed from the operators
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
