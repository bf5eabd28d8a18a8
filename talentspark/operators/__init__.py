"""DataFrame -> DataFrame building blocks of the matching and monitoring jobs."""
