"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces empty output.
- Extra columns are ignored regardless of name, and the `drop_` functions pass them through unchanged.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.

Each operator's docstring describes how it handles ties, duplicate rows and null ids.
"""
