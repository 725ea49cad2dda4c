"""Text corpus preparation for language-model training: extract, score, deduplicate, mix, encode, archive, search.

Nothing else in the library depends on this package. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
