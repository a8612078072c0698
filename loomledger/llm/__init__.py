"""Operations of a training-data pipeline: cleaning, deduplicating and packing text corpora.

Every operator takes and returns DataFrames and works on whole tables; the
modules' docstrings state the result for nulls, empty texts and repeated rows.
"""
