"""Dataset-specific schemas, column roles, taxonomies and generation rules."""
