"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output.

A *document* is a row with an integer ``doc_id`` and a string ``text``. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pandas, pyarrow and tiktoken but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
