"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Text operators read ``doc_id`` (a long) and ``text``; vector operators read ``vec_id`` (a long) and ``embedding``.
Extra columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
