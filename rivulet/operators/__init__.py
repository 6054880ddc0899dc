"""DataFrame-to-DataFrame operators: parsing, enrichment, anomaly detection, archiving, metrics."""
