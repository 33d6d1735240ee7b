"""Machine learning models trained on the catalog and its history."""
