"""DataFrame-to-DataFrame analytics. Operators never read the system clock or write to tables."""
