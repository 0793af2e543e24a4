"""Prepare text corpora for language-model training: filter, deduplicate, scrub, score and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and texts are never truncated.
- IDs may be null or duplicated. Every input row is processed and gets its own result.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. An operator that adds columns to its input overwrites any
  existing columns with the same names.
"""
