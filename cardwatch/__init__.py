"""cardwatch: card-transaction analytics and fraud scoring on Apache Spark.

Operators are plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions that take column names as arguments; the presets in
``cardwatch.plans`` compose them into the transaction jobs.
"""

__version__ = "0.1.0"
