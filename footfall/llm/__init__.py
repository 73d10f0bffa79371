"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Cleaning: ``html_extraction``, ``line_dedup``, ``simhash``, ``decontamination``, ``secret_scan``.
Scoring: ``language``, ``quality``, ``toxicity``. Selection: ``mixing``, ``vector_search``.
``queries`` applies each operator to a directory of tables. Documents have an integer ``doc_id`` and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
