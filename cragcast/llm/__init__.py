"""Operators that prepare text corpora for language-model training.

Nothing else in the package imports this subpackage.  Its functions run in
Python workers, which may have no copy of the package, so they are shipped by
value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
