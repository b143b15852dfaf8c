"""DataFrame operators shared across jobs. None of them sends an unbounded group to a single task."""
