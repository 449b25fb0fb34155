"""Multi-step jobs that write to stores. All are idempotent and safe to restart after a crash."""
