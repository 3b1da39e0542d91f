"""DataFrame-level building blocks shared by the jobs in ``cormorant.plans``."""
