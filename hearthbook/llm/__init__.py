"""Preparation of training text: formatting, filtering, deduplication and packing.

Every operator takes DataFrames and returns DataFrames; :mod:`.queries` holds the
ready-to-run jobs over a data set folder.
"""
