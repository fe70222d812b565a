"""Models that impute missing values and flag suspect ones. Rows are scored by models not trained on their label."""
