"""Preparing text, embeddings and web pages as training data for language models.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to the input tables. Operators take the columns they need by name, leave
their input as it is, and treat every row alike at any size of the input.
"""
