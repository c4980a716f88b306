"""tallyfeed: keyed rating feeds on Spark.

A feed delivers text records ``program,season,episode,rating`` through a
message log. tallyfeed validates the records, keeps the latest rating per
(program, season, episode) key in a keyed table, and reports totals, series
and shares per program, in batch or with Structured Streaming. Every step is
a DataFrame job, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
