"""Load, check and analyse social-benefit payment records on Apache Spark."""

__version__ = "0.1.0"
