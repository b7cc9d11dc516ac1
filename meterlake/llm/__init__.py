"""Text corpus preparation for LLM training. The rest of the library does not use this package.

Some operators run NumPy and Arrow code inside tasks. That code is pickled by value and shipped
with each task, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
