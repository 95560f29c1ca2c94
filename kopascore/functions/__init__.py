"""Column helpers and the distributed ordering machinery."""
