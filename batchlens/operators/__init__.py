"""DataFrame transformations, one module per workload."""
