"""Job audit logging and reports over the audit records."""
