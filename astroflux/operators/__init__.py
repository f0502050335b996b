"""DataFrame -> DataFrame transformations of the measurement model."""
