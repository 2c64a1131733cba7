"""Text preprocessing for language model training: profiling, filtering, deduplication and mixing.

Operators read the ``doc_id`` and ``text`` columns, plus ``source`` or ``url`` where documented.
All other columns pass through regardless of name, except that an output column replaces an input
column of the same name. A word is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
