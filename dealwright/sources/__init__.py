"""CRM export readers and I/O utilities for tables and files."""
