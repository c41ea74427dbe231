"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames.
``queries`` applies them to a folder of tables (``documents``, ``pages``,
``benchmark``). Nothing else in the library imports this subpackage.
"""
