"""Entry points for scheduled batch jobs and long-running streaming jobs."""
