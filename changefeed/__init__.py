"""Spark jobs for database change streams.

The package validates and decodes JSON change messages captured from a MySQL
binlog, locates orders by the phone prefix of the buyer, counts change messages
per source database with daily rollover and restart recovery, and renders the
results as dashboard messages.  Every operator is a DataFrame function built
from Spark SQL expressions, so the same code serves batch replays and
Structured Streaming micro-batches.

Layout:

* ``functions``  column expressions: strict JSON tests, business-day clock, counters
* ``sources``    readers of the change log, dimension, snapshots and commits
* ``operators``  DataFrame -> DataFrame steps (decode, locate, count, render)
* ``plans``      batch jobs over a folder of tables, one per published result
* ``streaming``  the live jobs: order locations and change counters
* ``sinks``      idempotent table writers and message feeds
* ``settings``   the default topics, keys, offsets and tags every job takes as arguments
"""
