"""Structured Streaming jobs.

No job sets a watermark, because late alerts must never be dropped. All jobs accept input in any
order and batching, and resume from their checkpoint without losing or duplicating rows. Each
checkpoint is tied to one output folder and must be kept with it.
"""
