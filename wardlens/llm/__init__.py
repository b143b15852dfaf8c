"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
