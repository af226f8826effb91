"""ridelake: taxi-trip and ride-event analytics on Apache Spark.

The package is a library of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``, ``sources``, ``streaming``, ``ml``) and the trip pipelines composed
from them (``plans``).  Every job is declared with the DataFrame API so that
Catalyst can push filters into the Parquet scans, prune columns and choose the
join strategy; Python only runs where a model or encoder has to.
"""

__version__ = "0.1.0"
