"""DataFrame-to-DataFrame operators of the support analytics jobs."""
