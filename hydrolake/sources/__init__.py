"""Typed scans of the network tables and the storage jobs that write them."""

from hydrolake.sources.tables import Dataset, load_dataset, typed_scan

__all__ = ["Dataset", "load_dataset", "typed_scan"]
