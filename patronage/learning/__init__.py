"""Models and explainability: boosted trees, nearest neighbours, oversampling and clustering."""
