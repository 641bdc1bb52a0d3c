"""Operators that turn a text corpus into training data for language models.

Documents are rows with a `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- only the documented columns are read, so extra columns cannot collide with internal ones, and
  functions that filter or repeat documents pass all columns through unchanged;
- results don't depend on row order or partitioning.
"""
