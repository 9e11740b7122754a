"""Writers that are safe to repeat: a retried micro-batch or rerun job
leaves the target unchanged."""
