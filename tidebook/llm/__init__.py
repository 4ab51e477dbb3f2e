"""Operators that preprocess a text corpus for language model training. Nothing else in the library depends on them.

Documents are passed as a DataFrame with `doc_id` (bigint) and `text` columns. Each operator documents how it handles
null IDs, ties and duplicate rows. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. If an operator returns its input columns, they pass through unchanged, except that
  an output column overwrites an input column of the same name.
"""
