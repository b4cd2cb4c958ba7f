"""Readers and writers for raw JSON directories, full tables and individual partitions."""
