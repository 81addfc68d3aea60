"""Text preprocessing operators for language model training.

Most take a DataFrame of documents with ``doc_id`` and ``text`` columns. ``jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that tasks also run when the executors cannot import it from the checkout.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
