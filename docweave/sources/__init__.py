"""Sources: reading tables and fetching records by id."""
