"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and encoding.

Operators take DataFrames with conventional column names (``doc_id`` and ``text``, ``page_id`` and ``html``,
``vec_id`` and ``embedding``). Operators that compute metrics return only the id and their output columns; those that
filter rows return the input columns unchanged. Input and output column names therefore never collide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
