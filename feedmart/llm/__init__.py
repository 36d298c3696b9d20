"""Text preprocessing for language model training: filtering, deduplication, tokenization and layout.

Nothing else in the library depends on this package. Its operators read only the columns they name,
so other columns cannot cause name collisions. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need feedmart installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
