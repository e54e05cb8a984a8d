"""DataFrame operators: log filters, reports, account jobs and analytics."""
