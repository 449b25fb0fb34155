"""Spark ML models trained on bars. Features use backward-looking window functions only, to avoid look-ahead bias."""
