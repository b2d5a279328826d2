"""Operators for preparing large text and vector collections as training data.

Every operator takes and returns DataFrames; ``jobs`` applies them to the
``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables of a folder.
"""
