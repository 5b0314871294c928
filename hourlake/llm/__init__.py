"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Code that runs inside tasks is pickled by
value, so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
