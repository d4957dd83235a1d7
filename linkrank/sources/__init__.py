"""Sources and sinks: dump lines, the edit feed, stored state and text rankings."""

from linkrank.sources.dump import read_dump

__all__ = ["read_dump"]
