"""End-to-end jobs: each takes a session and a folder of tables and returns its result."""

from quarry.plans import accidents, corpus, feeds, links, movies, tweets

__all__ = ["accidents", "corpus", "feeds", "links", "movies", "tweets"]
