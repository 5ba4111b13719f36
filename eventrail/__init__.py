"""eventrail: keyed event routing, validation and state tracking on Spark.

The library reads keyed records (topic, partition number, offset, time, key,
value) from tables or streams, decodes schemaless JSON payloads, routes each
event by ordered rules, sets aside corrupt, invalid and oversize records,
keeps per-key state, emits periodic snapshots of that state and publishes the
results through checkpointed sinks.  Every operator is a plain function from
DataFrame to DataFrame (or Column to Column) so jobs compose with
``DataFrame.transform`` and Catalyst plans them end to end.
"""

__version__ = "0.1.0"
