"""Operators that turn a text corpus into training data for language models.

A documents table has an integer ``doc_id`` and a string ``text``. Unless documented otherwise, each operator:

- returns one row per input row with all input columns, overwriting any that share a name with an output column;
- treats null text as empty and sorts null ids last;
- produces the same result for rows with the same id and text;
- returns empty output for empty input.
"""
