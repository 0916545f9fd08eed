"""Stock prices and regulatory filings on Apache Spark.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations
``sources``    readers and writers
``models``     statistical models
``jobs``       batch jobs that read from and write to storage
``streaming``  Structured Streaming counterparts of the batch jobs
``plans``      named queries over a directory of input tables
"""

__version__ = "0.1.0"
