"""Preparing documents for language-model training: cleaning, de-duplication,
screening, mixing, and writing token ids.

Every operator takes and returns DataFrames; ``queries`` binds them to the
``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a data folder.
"""
