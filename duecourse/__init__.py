"""Order fulfilment analytics and late-delivery prediction on Apache Spark."""

__version__ = "0.1.0"
