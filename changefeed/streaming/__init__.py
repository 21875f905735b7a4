"""The live jobs on Structured Streaming: order locations and change counters.

Each job reads broker records as a stream, runs the same operators as the
batch plans inside ``foreachBatch``, and writes through the idempotent sinks,
so a restart from the checkpoint neither loses nor repeats rows.
"""
