"""DataFrame-to-DataFrame transformations that never read from storage or the system clock."""
