"""Structured Streaming jobs that keep warehouse tables up to date.

None of them sets an event-time watermark, because a change must be applied however late it
arrives. Each job returns its active ``StreamingQuery``.
"""
