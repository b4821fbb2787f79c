"""Text preprocessing for language-model training: archives, filtering, deduplication, tokenization and vector search.

Nothing else in the library imports this package. Its task code is pickled by value and shipped with the tasks, so
executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
