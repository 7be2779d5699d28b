"""Operators for preparing language-model training text.

Each module holds one operator over Spark DataFrames; ``queries`` applies them to
the tables of a data folder. Nothing outside this subpackage imports it.
"""
