"""Text preprocessing for LLM training: filtering, deduplication, mixing, tokenization, sharding and search.

Document DataFrames have ``doc_id``, ``text``, ``lang`` and ``source`` columns; vector DataFrames have ``vec_id``,
``embedding`` and ``label``. Each operator reads only its documented columns. Other columns pass through
regardless of name, except that an output column overwrites an existing column with the same name.
"""

import sys

from pyspark import cloudpickle

from fuelcast import errors

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
