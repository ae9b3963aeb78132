"""Operators that prepare web text for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them, with production parameters, to the landed ``documents``, ``pages`` and
``benchmark`` tables.
"""
