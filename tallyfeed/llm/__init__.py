"""Preparing text corpora for language-model training: filtering, duplicates, counts, mixing, packing.

Every operator takes and returns DataFrames. The Python code that runs inside
tasks is imported from this package, so executors need the package and its
libraries (``--py-files`` or an installed copy).
"""
