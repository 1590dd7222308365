"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Its task code is pickled by value, so
executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
