"""Operations that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Operators take the columns they
need by name and ignore all others.
"""

import sys

from pyspark import cloudpickle

# The functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
