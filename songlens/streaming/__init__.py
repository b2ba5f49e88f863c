"""The song jobs kept current as new song files land in a folder.

See :mod:`songlens.streaming.song_streams`.
"""

from songlens.streaming.song_streams import (
    genre_crossover_stream,
    genre_labels_stream,
    loudness_trend_stream,
    mode_histograms_stream,
    song_ingest_stream,
    watch_song_files,
)

__all__ = [
    "genre_crossover_stream",
    "genre_labels_stream",
    "loudness_trend_stream",
    "mode_histograms_stream",
    "song_ingest_stream",
    "watch_song_files",
]
