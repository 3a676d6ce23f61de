"""Writers for topics and tables: envelope folders, Kafka, and changelog tables."""
