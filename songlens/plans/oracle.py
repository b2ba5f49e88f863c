"""Reference SQL for the queries, stated over the song tables.

Each query with an exact answer has a ``<name>.sql`` file beside the query
code in ``songlens/plans``: DuckDB SQL over the tables ``song_lines``,
``tracks`` and ``genre_terms`` registered as views.  ``{default_keywords}`` stands
for the rows of the default lexicon.  The tests run them and compare with the Spark queries.
"""

from __future__ import annotations

from importlib import resources

from songlens.lexicon import DEFAULT_KEYWORDS, GENRE_ORD


def with_default_keywords(sql: str) -> str:
    """Put the default lexicon's (genre_ord, genre, keyword) rows in place of ``{default_keywords}``."""
    rows = [f"({GENRE_ORD[genre]}, '{genre}', '{word}')" for genre, words in DEFAULT_KEYWORDS.items() for word in words]
    return sql.replace("{default_keywords}", ", ".join(rows))


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has reference SQL."""
    folder = resources.files("songlens.plans")
    return {
        entry.name[: -len(".sql")]: with_default_keywords(entry.read_text(encoding="utf-8"))
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
