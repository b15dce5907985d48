"""Column expressions. Nothing here shuffles, reads or writes."""
