"""Access control and auditing."""
