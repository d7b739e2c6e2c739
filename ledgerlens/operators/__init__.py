"""DataFrame operators: the audit and every report, reconciliation and quality check."""
