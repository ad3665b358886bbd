"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. In all operators, null text is treated as empty, long text
is never truncated, a null ``doc_id`` sorts last, extra columns of any name or type do not affect processing, and empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
