"""DataFrame-to-DataFrame operators of the warehouse, the reports and the checks."""
