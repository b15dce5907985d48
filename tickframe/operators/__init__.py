"""DataFrame-to-DataFrame operators on points, bars and metrics."""
