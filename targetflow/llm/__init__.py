"""Preparation of training text: quality, duplicates, language, personal data, tokens, packing.

Every operator takes DataFrames and returns DataFrames. It selects the columns it needs by name and
keeps its own column names in its result, so other columns of the input, whatever their names, are
left out and never clash.
"""
