"""DataFrame -> DataFrame building blocks of the flight delay workload."""
