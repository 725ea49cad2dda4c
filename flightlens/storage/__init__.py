"""Storage for job outputs: the warehouse directory, scratch space and external tables."""
