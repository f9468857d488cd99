"""Model lineage and the batch jobs that build and publish the models."""
