"""DataFrame -> DataFrame operators, one module per lakehouse layer."""
