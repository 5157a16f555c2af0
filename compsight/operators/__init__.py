"""DataFrame -> DataFrame steps of the comparable-sales workload."""
