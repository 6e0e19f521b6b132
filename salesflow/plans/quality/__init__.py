"""Data quality checks: values lost or overwritten by loads, and inconsistencies between stored tables."""
