"""Prepare text for language model training: extraction, filtering, deduplication, mixing and sharding.

Unless documented otherwise, an operator returns its input rows with its result columns added.
A result column replaces an input column of the same name; all other columns pass through,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
