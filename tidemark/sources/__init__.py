"""Table scans, declared schemas and validated ingest."""

from tidemark.sources.schemas import (
    ACTOR_FILMS,
    DEVICES,
    GAME_DETAILS,
    WEB_EVENTS,
    ACTORS,
    ACTORS_HISTORY_SCD,
    USER_DEVICES_CUMULATED,
    HOSTS_CUMULATED,
    HOST_ACTIVITY_REDUCED,
    FILM_STAT,
)
from tidemark.sources.tables import read_table, read_declared, SchemaMismatch
from tidemark.sources.ingest import split_quarantine, ingest

__all__ = [
    "ACTOR_FILMS",
    "DEVICES",
    "GAME_DETAILS",
    "WEB_EVENTS",
    "ACTORS",
    "ACTORS_HISTORY_SCD",
    "USER_DEVICES_CUMULATED",
    "HOSTS_CUMULATED",
    "HOST_ACTIVITY_REDUCED",
    "FILM_STAT",
    "read_table",
    "read_declared",
    "SchemaMismatch",
    "split_quarantine",
    "ingest",
]
