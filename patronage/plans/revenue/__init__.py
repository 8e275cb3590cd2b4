"""Revenue: cleaning the billing export, rollups, order features, forecasts and incremental loads."""
