"""Reading and writing ledgers, delivered feeds, CSV files and catalog tables."""
