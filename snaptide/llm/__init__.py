"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Each input row produces one output row. Other columns pass through, except that result columns overwrite
  existing columns of the same name. Empty input produces empty output.
- Null text is treated as an empty string.
- Texts are processed whole. A task needs memory for one bounded batch, or for a single text if that is larger.
- Rows with a null id are excluded from cross-document comparisons and pass through unchanged.
- "First" means the smallest ``doc_id``. Different texts with the same id are ordered by their hashes.
"""
