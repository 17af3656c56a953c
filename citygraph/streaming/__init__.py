"""Structured Streaming jobs: the gazetteer, its coverage and load counts kept current as statements
arrive. Late rows are never dropped: every job keeps exact state instead of relying on a watermark."""
