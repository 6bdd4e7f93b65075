"""Structured Streaming jobs that incrementally update stored tables."""

from tastemate.streaming.ingest import LineIngest
from tastemate.streaming.ratings import CurrentRatings, MovieActivity, UserStatistics
from tastemate.streaming.serving import ErrorMonitor, NewcomerLists, RequestScoring

__all__ = [
    "CurrentRatings",
    "ErrorMonitor",
    "LineIngest",
    "MovieActivity",
    "NewcomerLists",
    "RequestScoring",
    "UserStatistics",
]
