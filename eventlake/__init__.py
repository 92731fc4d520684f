"""eventlake: a Spark-native raw -> clean -> daily event pipeline.

JSON event files land in a folder; the raw (bronze) layer keeps every delivered
record with rescued misfits and file lineage, the clean (silver) layer keeps one
row per event key, and the daily (gold) layer counts clean events per day.
Around that core sit the operators a data team needs to run it: schema
inference and evolution, quality rules, deduplication strategies, event-time
windows, approximate sketches and operational reports.
"""

__all__ = ["session"]
