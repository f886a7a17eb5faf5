"""Writers: partitioned population tables, per-district delivery and the
flat exchange format."""
