"""logsift: security-log analytics on Spark.

The package turns staged JSON log files into a raw table with file and row
lineage, curates the raw records into typed rows, and runs security reports,
text digests, threat classification and streaming detections over them.

Sub-packages:

* ``functions``  column expressions (time, JSON paths, text templates)
* ``sources``    table, staging-folder and JSON-file readers and writers
* ``operators``  DataFrame-to-DataFrame building blocks and reports
* ``plans``      jobs that read a folder of tables and run one report or flow
* ``streaming``  Structured Streaming versions of ingest, curation and alerts
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
