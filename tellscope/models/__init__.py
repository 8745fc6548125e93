"""Random forests on metadata, and pixel classifiers trained in parallel across the cluster."""
