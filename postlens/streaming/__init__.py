"""Structured Streaming jobs: the incremental versions of the batch jobs.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint folder and writes through a sink that survives restarts:

* Spark's file sink, which commits each micro-batch exactly once; or
* ``foreachBatch`` writes tagged with the micro-batch id. A batch retried
  after a failure writes the same rows again under the same id; every reader
  of such a table collapses them (see ``tagged``).
"""
