"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Reports have a fixed schema and one row per input row, even when IDs are null or duplicated. Other input
  columns are ignored, regardless of their names.
- Functions that filter or repeat documents return the input columns unchanged.
- Empty input produces an empty result with the usual schema.
"""
