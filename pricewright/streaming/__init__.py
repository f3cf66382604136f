"""Structured Streaming jobs.

Each job processes all available files and returns its stored result. Rerunning it with the same
workspace resumes from its checkpoint, so it can be scheduled at any frequency.

Late data is always accepted, so a watermark could never evict anything from a state store. Jobs
therefore keep their state in Parquet tables, and each micro-batch reads only part of that state.
"""
