"""Writers for the published outputs and for tables that are updated in place."""
