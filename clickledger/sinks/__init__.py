"""Writers for reports and incremental tables."""
