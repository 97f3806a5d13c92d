"""Writing results: task-tagged tables, upserts, insert-if-missing and trimmed leaderboards."""

__all__ = [
           ]
