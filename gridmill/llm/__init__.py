"""Corpus preparation for language-model training: filtering, de-duplication, scoring, tokenising, archiving.

Every operator takes and returns DataFrames and names its own working columns, so an input may hold any
further columns.  A result column replaces an input column of the same name.
"""
