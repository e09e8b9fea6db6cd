"""Operators that prepare a text corpus for training language models.

They take DataFrames with a long `doc_id` and a string `text`, and read only the columns named in their
docstrings. Words are delimited by ASCII whitespace. Nothing else in Wattloom imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need dependencies such as NumPy but not Wattloom itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
