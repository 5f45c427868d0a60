"""Readers and writers: Parquet tables, CSV delivery trees, stored datasets
with completion markers, incremental and partitioned loads."""
