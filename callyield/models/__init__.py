"""Training, table serialization and DataFrame scoring for the two response models."""
