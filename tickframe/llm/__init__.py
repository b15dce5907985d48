"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both may contain duplicates and nulls.
Unless an operator documents otherwise, other columns pass through regardless of their names, and an output column
replaces an input column of the same name.
"""
