"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Operators take DataFrames
and column names; ``pitwall.llm.queries`` applies them to the corpus tables.
"""
