"""Comparable-sales analytics on Spark.

The package turns exported appraisal files into ranked, explained comparable
sales.  Every step is a DataFrame transformation or a Spark job over whole
tables:

* ``sources``    readers and writers for appraisal documents, CSV tables, the
                 geocode cache document and the address worklist;
* ``functions``  column expressions that parse the free-text attributes;
* ``operators``  DataFrame -> DataFrame steps (current versions, records,
                 cleaning, geocoding, pair features, labels, feedback,
                 ranking, attributions, reports);
* ``plans``      named jobs that read a folder of tables and run one step
                 end to end;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_code_by_value() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions and classes used inside Pandas UDFs and ``mapInPandas`` are
    serialised by value instead of by module reference.
    """
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_code_by_value()
