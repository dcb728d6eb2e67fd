"""Column expressions used by the loaders, builds and reports."""
