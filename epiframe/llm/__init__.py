"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames (``documents``, ``pages``
or ``conversations``) and the ready-made job that applies it to a stored table.
Nothing else in the package depends on this subpackage.
"""
