"""Revenue, churn and segmentation analytics for CRM data, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
