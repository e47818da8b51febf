"""Readers and writers: Parquet tables, text, JSON, delimited and fixed-width
records, images, file and socket streams, and the sinks the jobs write to."""
