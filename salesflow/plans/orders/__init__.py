"""Order ingestion: load landed search pages into the sellers, orders and items tables."""
