"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. Null text is treated as empty, and text is never
truncated. An empty input produces an empty result. An operator that adds a column overwrites any
existing column with that name and passes all other columns through, regardless of their names.
"""
