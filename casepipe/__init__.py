"""Case surveillance on Apache Spark: from downloaded case files to reports, estimates and models."""

__version__ = "0.1.0"
