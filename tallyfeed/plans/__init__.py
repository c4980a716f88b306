"""Ready-made jobs over a feed folder; each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the feed's tables as ``<name>.parquet``: rating_messages,
rating_snapshot, rating_lines and consumer_offsets. Jobs that write tables
or checkpoints put them in a fresh folder below ``spark.checkpoint.dir``.
"""
