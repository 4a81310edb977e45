"""I/O for raw extracts, stored tables, file exports and the alert service."""
