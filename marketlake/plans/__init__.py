"""Plans over the raw tables: models, audits, builds, refreshes and merges."""
