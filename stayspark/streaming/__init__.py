"""Structured Streaming jobs that incrementally update summaries, features, predictions and models.

No job uses a watermark, so late data is never dropped and the final tables match their batch
counterparts. Each job owns one directory and resumes from the checkpoint there when restarted.
"""
