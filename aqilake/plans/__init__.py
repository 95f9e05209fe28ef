"""Jobs (multi-step pipelines with writes) and the named queries over a dataset folder."""
