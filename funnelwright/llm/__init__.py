"""Text corpus preparation for language model training: filtering, deduplication, tokenization, search and scoring.

Operators take a DataFrame with integer `doc_id` and string `text` columns. The rest of the library does not import
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
