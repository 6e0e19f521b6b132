"""Sales analytics over the stored orders and lines. Amounts are never summed across currencies."""
