"""DataFrame operators: ``DataFrame -> DataFrame`` functions over named columns."""
