"""Operators that prepare a text corpus for training language models.

The input is a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Each input row produces one output row. Null and duplicate IDs are passed through unchanged.
- Extra columns are ignored regardless of name. Functions that return documents preserve all columns unchanged.
- Empty input produces an empty result with the usual output schema.
- Each text is processed whole. Task memory scales with the longest text, not with the number of texts.
- Offsets are 0-based code point positions, and end offsets are exclusive.
"""
