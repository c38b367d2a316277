"""Writers for published outputs and for tables that are updated incrementally across runs."""
