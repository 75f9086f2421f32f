"""Structured Streaming jobs, built on :class:`flowsentry.streaming.job.StreamJob`."""
