"""Report plans built from the operators, and the named jobs that run them on a data folder."""
