"""Structured Streaming jobs that read from file sources.

No job uses a watermark: a month can be restated and a score can arrive arbitrarily late, so late
data is never dropped. All jobs resume from their checkpoint location on restart.
"""
