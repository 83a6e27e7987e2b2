"""Feature encoding, distributed training, scoring, persistence and run logging for the two engagement models."""
