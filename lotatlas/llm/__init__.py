"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

They take `docs`, a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null `doc_id` cannot be referenced and are dropped.
- Rows are deduplicated by `doc_id`, keeping the row with the lexicographically greatest text.
- Extra columns are ignored regardless of their names, and the `drop_*` functions pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
