"""Row-level column expressions for text, timestamps, device IDs and retention bands."""
