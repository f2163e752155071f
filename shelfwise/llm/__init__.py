"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take a DataFrame with ``doc_id``
and ``text`` columns and follow these conventions unless documented otherwise:

* Null text is treated as empty. A null ``doc_id`` is passed through like any other value.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Texts are never truncated. A task holds a few megabytes of text at a time, or one longer text.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
