"""Operators that turn a text corpus into LLM training data. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
