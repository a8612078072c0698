"""Structured Streaming jobs over landed files.

Each job reads a folder of landed Parquet files as a stream and handles every
micro-batch in ``foreachBatch``. A batch writes only its own ``epoch=N``
partition of each state table (overwritten if the batch is replayed), and
computes it from the batch plus epochs before ``N``. Merges are associative
(``max_by``/``min_by`` over the arrival order, sums, unions), so the tables
read back equal the batch jobs over the whole input however it was split, and
a replay after a crash writes the same partition again.
"""
