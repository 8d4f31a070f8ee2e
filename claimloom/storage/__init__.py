"""Output storage: atomic folder writes, shared scratch space and incremental batch tables."""
