"""Streaming jobs that update results incrementally as revisions and page changes arrive.

Edits can arrive years late and must still count, so there are no watermarks and state never
expires. State is therefore kept in Parquet tables, which other jobs can query, rather than in a
state store. Each job takes streams from ``sources.feeds.stream_table`` and a dedicated state
directory, processes all available data, and returns its stored result. Rerunning a job with the
same directory resumes from its checkpoint.
"""
