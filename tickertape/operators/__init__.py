"""DataFrame -> DataFrame building blocks of the engine."""
