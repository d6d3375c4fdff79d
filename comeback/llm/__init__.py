"""Operators that turn crawled pages and documents into training data for language models.

Documents have an integer `doc_id` and a `text` column; some operators also need `lang` and
`source`. Pages have `page_id`, `url` and `html`. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
