"""Text corpus preparation for LLM training: filtering, deduplication, packing and sharding.

The per-batch code in this package is pickled by value, so executors need its third-party
dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
