"""Operators: DataFrame transformations that write no output.

Most are lazy. Those that need an intermediate result eagerly materialize it to the shared
workspace directory when called (see ``scale.workspace``).

Unless documented otherwise, duplicate rows are counted, strings are compared exactly, null ids
never match, and a stage is reached when its timestamp is set, regardless of the offer's status.
"""
