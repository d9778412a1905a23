"""Structured Streaming jobs that incrementally update tables as case and revision files arrive.

Cases can be published months late and must still be counted, so no job sets a watermark. Aggregates bounded by the
number of locations and dates use Spark's state store. State that grows with the number of cases is stored in
Parquet instead, to avoid memory pressure on the executors.
"""
