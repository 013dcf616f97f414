"""Text corpus preprocessing for language model training.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``, and empty input
  produces empty output;
- operators that report on documents return ``doc_id`` plus their own columns, and ignore all other input columns;
- operators that filter or transform documents pass all other columns through, regardless of their names.
"""
