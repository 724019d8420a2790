"""Operators that prepare text corpora for training language models.

Unless documented otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` column and a
``text`` column. Extra columns are ignored or passed through and never collide with an operator's
internal columns. A *word* is a run of characters other than ASCII whitespace, and null text has no
words. Nothing else in dishlake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
