"""Text preprocessing for LLM training: scan, filter, deduplicate, mix, format and pack.

Operators take a DataFrame of either documents (bigint ``doc_id``, string ``text``) or
conversation turns. Intermediate results are written to the ``spark.checkpoint.dir`` directory.
"""
