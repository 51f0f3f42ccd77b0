"""Operations that turn raw web crawls and documents into language-model training data.

Functions that run on executors travel with their tasks, so the package need
not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
