"""Machine learning on incident data: prediction, clustering and matching."""
