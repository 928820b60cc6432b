"""Structured Streaming jobs that process downloaded data as it arrives.

Each ``start_*`` function takes a stream and an output directory, checkpoints there, and resumes from that checkpoint.
No job sets a watermark, so late rows are never dropped. State is kept small by limiting what is stored, not by expiry.
"""
