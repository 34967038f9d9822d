"""Operators that prepare text corpora for language-model training, and the queries that apply them.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds one function of
(session, tables folder) for each operator over the stored tables.
"""
