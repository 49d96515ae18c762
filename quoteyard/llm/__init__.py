"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``quoteyard.llm.queries`` applies them to the
tables of a source folder.
"""
