"""MLlib pipelines: regression, classification, clustering and explanations."""
