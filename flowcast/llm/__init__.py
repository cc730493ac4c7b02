"""Text corpus preprocessing for language-model training.

Each operator reads the columns it specifies, usually `doc_id` (an integer) and `text`. All
operators handle edge cases consistently:

- Other columns are ignored or passed through unchanged, regardless of their names.
- Null text is treated as an empty string, and long text is never truncated.
- Each input row is a separate document, even if its id is null or the row is a duplicate.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
