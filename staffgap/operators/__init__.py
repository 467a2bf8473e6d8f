"""DataFrame-to-DataFrame operators of the staffing report."""
