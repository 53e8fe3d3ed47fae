"""Structured Streaming jobs over the encounter feed, the score log and the landing zone.

Each job processes all available data and returns its output table. Rerunning a job with the same ``output_dir``
resumes from its checkpoint; passing ``interval`` runs it continuously with a processing-time trigger. No job uses a
watermark, because records can arrive weeks late and must still be included.
"""
