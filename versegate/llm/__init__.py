"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables, and ``corpus_pipeline.py`` in the repository root chains five of them.

All operators treat null text as an empty string and process each text without truncation. Row-wise
operators follow ``withColumn`` semantics: an input column with the same name is replaced, and all
other columns pass through.
"""
