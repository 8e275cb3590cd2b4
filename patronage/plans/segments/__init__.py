"""Customer segmentation: feature preparation, clustering and cluster evaluation."""
