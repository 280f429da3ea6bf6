"""Customer histories, shared-contact alerts and platform monitoring on Apache Spark."""

__version__ = "0.1.0"
