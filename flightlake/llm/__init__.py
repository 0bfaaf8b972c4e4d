"""Operators that turn a text corpus into training data for language models.

*Documents* are a DataFrame with an integer `doc_id` and a `text` column. A *word* is a sequence of characters
other than ASCII whitespace. Reporting operators read only the columns they reference, and filtering
operators return their input columns unchanged, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
