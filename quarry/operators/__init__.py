"""DataFrame -> DataFrame operators, grouped by domain."""

from quarry.operators import ingest, movies, ordering, temporal, text

__all__ = ["ingest", "movies", "ordering", "temporal", "text"]
