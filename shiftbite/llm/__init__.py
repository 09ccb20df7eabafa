"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, plus ``lang``
or ``source`` where documented. Vector operators take ``vec_id`` and ``embedding``. Other columns
may have any name: operators either ignore them or pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
