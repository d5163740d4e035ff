"""Text corpus preprocessing for language model training.

The operators expect the columns ``doc_id`` and ``text`` (or ``url``, or ``vec_id``, ``embedding``
and ``label``). Unless documented otherwise, each returns all input rows, including duplicates,
with its results appended as new columns. Other columns pass through regardless of name, except
that an input column with the same name as an output column is overwritten.
"""
