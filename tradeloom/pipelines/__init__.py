"""Multi-step pipelines that read from a data folder and write datasets."""
