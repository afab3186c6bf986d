"""Readers and writers: JSON trees, CSV folders, Parquet, partitioned and
versioned sinks, relational export."""
