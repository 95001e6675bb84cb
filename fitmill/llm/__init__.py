"""Corpus preparation for language-model training: filtering, deduplication and mixing.

`documents` describes the edge-case handling shared by all operators. `queries` applies each
operator to its table. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
