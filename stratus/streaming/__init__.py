"""Structured Streaming forms of the refresh jobs."""
