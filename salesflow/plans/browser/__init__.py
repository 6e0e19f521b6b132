"""Browse the loaded tables: catalog listings, pagination and CSV exports."""
