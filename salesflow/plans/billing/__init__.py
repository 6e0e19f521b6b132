"""Billing report jobs: select a period, poll for the report, save the file and load its rows."""
