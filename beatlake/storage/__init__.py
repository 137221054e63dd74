"""Storage layer: monthly partitions, keyed tables, the warehouse and scratch space."""
