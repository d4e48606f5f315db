"""Preparation of text for language-model training: tokenising, storing ids,
chat formatting, page extraction, sharding, filtering and de-duplication.

Every operator takes and returns DataFrames. Python runs in the tasks only
where Spark has no expression for the work, on Arrow batches that are cut
into slices of a few megabytes, so a worker's memory does not depend on the
size of its partition.
"""
