"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over a DataFrame of documents (or web pages):
it names the id and text columns it reads, ignores every other column, and
returns its results keyed by the id. ``queries`` applies them to the tables
of a snapshot folder.
"""
