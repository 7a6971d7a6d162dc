"""quarry: PySpark jobs for entity scoring, a token transfer ledger, GeoIP and
IP-list work, domain rules, keyword search, charset recovery and log archives.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so jobs chain with ``df.transform`` and Catalyst sees one plan.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions that run on executors (pandas UDFs, mapInPandas steps) are
# shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
