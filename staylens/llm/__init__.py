"""Jobs that prepare text for training language models.

Each module holds one operator as a function of DataFrames and the query that
applies it to a whole table. Per-text work runs in Arrow batches inside tasks;
partitioning, shuffles, joins and aggregation are Spark's.
"""
