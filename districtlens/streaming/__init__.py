"""Structured Streaming jobs for election night.

Each job module has a function (`follow_...` or `start_map_refresh`) that starts its queries on any
stream, and a job that replays a stored table through them. Watermarks are not used, because mail
ballots arrive days late and no vote may be dropped as late data.
"""
