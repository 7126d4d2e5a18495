"""Structured Streaming jobs.

Claims can arrive years late and must never be dropped, so no watermarks are used. Each job
processes all available files and then stops. When restarted with the same output folder, it
resumes from its checkpoint.
"""
