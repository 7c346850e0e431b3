"""Corpus preparation for language-model training.

One module per operator; each takes and returns DataFrames and names no data
folder. ``jobs`` applies them to the tables of a corpus folder.
"""
