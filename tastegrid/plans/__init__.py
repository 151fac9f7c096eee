"""End-to-end jobs built from the operators, reading raw tables from a folder."""
