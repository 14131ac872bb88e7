"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, packing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. See ``corpus`` for how they
handle nulls, duplicate rows and extra columns. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that functions running in Python workers ship with their tasks and the package
# only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
