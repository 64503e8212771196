"""ledgerline: Spark-native analytics for retail sales, gym membership, sensor
telemetry and login security data.

The package is a set of composable ``DataFrame -> DataFrame`` operators
(``operators``), column expressions (``functions``), readers and writers
(``sources``), named jobs built from them (``plans``), Structured Streaming
jobs (``streaming``) and MLlib pipeline builders (``models``).
"""

__version__ = "0.1.0"
