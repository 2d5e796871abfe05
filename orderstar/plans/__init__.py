"""Multi-step loads that write tables: entities, the star schema and the sync."""
