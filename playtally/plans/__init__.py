"""End-to-end jobs: from raw reviews or files to metrics, saved models and predictions."""
