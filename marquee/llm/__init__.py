"""Operators that prepare training text: filtering, deduplication, archiving, scoring and packing.

Each module holds one operator; ``queries`` applies them to the tables of a data folder. Nothing
else in the library imports this package.
"""
