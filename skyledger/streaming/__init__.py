"""Structured Streaming: query execution, exactly-once sinks and the jobs that consume the topic."""
