"""Scans and sinks: the landing zone, recorded feed responses, result stores."""
