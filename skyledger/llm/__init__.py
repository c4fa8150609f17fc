"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column, and some
also read ``lang`` and ``source``. All operators follow these conventions:

- Null text is treated as an empty string, and long text is never truncated.
- A document is keyed by its id and text together, so ids may be null or duplicated. Per-document
  results have one row for each input row, including duplicates.
- Other input columns never affect the result. When an operator adds columns to its input, it
  overwrites any existing columns with the same names.
- Empty input produces an empty result with the usual schema.
"""
