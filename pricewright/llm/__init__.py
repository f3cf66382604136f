"""Text corpus preparation for language model training: archives, filtering, deduplication, mixing and sharding.

The operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Unless
documented otherwise:

- null text is treated as empty, and texts are always processed in full;
- empty input produces an empty result with the usual schema;
- other columns pass through, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

from pricewright import errors

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
