"""Short lets, tourist licences and residential rents, analysed with Apache Spark."""

__version__ = "0.1.0"
