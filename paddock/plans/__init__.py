"""End-to-end jobs over a raw root: refreshes, presentation builds and reports."""
