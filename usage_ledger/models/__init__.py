"""Models trained on usage data, fitted with aggregations and applied with joins and column expressions."""
