"""Data sources and sinks: input directories, scratch space and the warehouse."""
