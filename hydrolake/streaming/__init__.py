"""Incremental and streaming maintenance of the hourly rollup and the station-hour report."""
