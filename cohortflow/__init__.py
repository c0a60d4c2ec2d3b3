"""cohortflow: state-transition (cohort flow) analytics on Spark.

Turns periodic snapshots of entities (customers) and the segment they hold
into month states, cohort paths, transition matrices and weighted flow graphs
(node and link tables with totals, shares, rates and report labels), plus the
table work around them: CSV, JDBC and catalog reads, table writes, value
recoding, date chunking and date-range deletes.

Every public operator takes and returns Spark DataFrames and only extends the
lazy plan; nothing is collected to the driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (pandas steps and
# streaming state functions) are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
