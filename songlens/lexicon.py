"""Genres and the default genre keyword lexicon.

Genres are ordered; the order decides ties and the secondary genre, so it is
part of the result.  A genre's keywords are matched as case-sensitive
substrings of artist terms.

The default keyword lists are MIT-licensed word lists; their licence is in
``KEYWORD_LISTS_LICENSE.txt`` beside this file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.runtime import literal_table

# The 16 genres in their fixed order; OTHER means "no genre" and has no keywords.
GENRES: tuple[str, ...] = (
    "ROCK", "POP", "HIP_HOP", "EDM", "JAZZ", "FOLK", "BLUES", "FUNK",
    "SOUL", "AMBIENT", "REGGAE", "WORLD", "LATIN", "CLASSICAL", "R_B", "OTHER",
)
OTHER_ORD = GENRES.index("OTHER")
GENRE_ORD: dict[str, int] = {g: i for i, g in enumerate(GENRES)}

# Default keywords of each genre, in their listed order (164 entries).
DEFAULT_KEYWORDS: dict[str, tuple[str, ...]] = {
    "ROCK": (
        "rock", "punk", "indie", "new wave", "metal", "hardcore",
        "grunge", "rockabilly", "grind", "gothic", "emo", "screamo",
        "dark wave", "darkwave", "beat", "psychobilly", "garage", "glam",
        "retro", "straight edge", "no wave", "sludge", "jrock", "aor",
        "thrash", "jive", "riot grrrl", "power violence", "powerviolence",
        "nwobhm",
    ),
    "POP": ("pop", "twee", "disco", "crooner", "cpop"),
    "HIP_HOP": ("hip hop", "rap", "grime", "gangsta", "crunk", "g funk", "hyphy", "bounce"),
    "EDM": (
        "electro", "house", "techno", "trance", "breakbeat",
        "drum and bass", "jungle", "freestyle", "gabba", "hardstyle",
        "new beat", "tribal", "eurodance", "dubstep", "grime",
        "electroclash", "rave", "goa", "speed core", "eurobeat",
        "bubblegum", "ghettotech", "ghetto tech", "schranz",
    ),
    "JAZZ": (
        "jazz", "swing", "bossa nova", "hard bop", "bebop", "ragtime",
        "cabaret", "honky tonk", "post-bop", "dixieland", "skiffle",
        "afro-cuban",
    ),
    "FOLK": ("folk",),
    "BLUES": ("blues", "gospel", "delta blues"),
    "FUNK": ("funk",),
    "SOUL": ("soul",),
    "AMBIENT": (
        "ambient", "chill-out", "chill out", "trip hop", "lounge",
        "new age", "relax", "illbient", "meditation", "drone",
        "calming", "relaxation",
    ),
    "REGGAE": ("reggae", "dub", "ska", "rocksteady", "rock steady", "rasta", "ragamuffin", "ragga"),
    "WORLD": (
        "world", "country", "bluegrass", "celtic", "flamenco",
        "traditional", "calypso", "ethnic", "bolero", "african",
        "soca", "exotica", "zouk", "zydeco", "klezmer", "polka",
        "arabic", "vallenato", "balkan", "newgrass", "fado", "greek",
        "turkish", "ethno", "soukous", "oriental", "laika", "bouzouki",
        "rebetika",
    ),
    "LATIN": (
        "latin", "samba", "salsa", "mambo", "tango", "rumba", "latino",
        "reggaeton", "bolero", "flamenco", "tropical", "merengue",
        "mariachi", "ranchera", "tejano", "boogaloo", "batucada",
        "banda", "bachata", "lambada", "charanga", "tex-mex", "latina",
    ),
    "CLASSICAL": ("classical", "symphonic", "opera", "baroque", "symphony"),
    "R_B": ("r&b", "doo-wop"),
    "OTHER": (),
}


def default_lexicon(spark: SparkSession) -> DataFrame:
    """The default lexicon as a (genre_ord, genre, keyword) table of 164 rows."""
    rows = [(GENRE_ORD[g], g, k) for g in GENRES for k in DEFAULT_KEYWORDS[g]]
    return literal_table(spark, rows, ("genre_ord", "genre", "keyword"))


def genre_name(ord_col: Column) -> Column:
    """Genre name of a genre ordinal (0 to 15)."""
    return F.element_at(F.array(*[F.lit(g) for g in GENRES]), ord_col + 1)


def genre_ordinal(name_col: Column) -> Column:
    """Ordinal of an exact genre name, or null for any other text."""
    return F.array_position(F.array(*[F.lit(g) for g in GENRES]), name_col).cast("int") - 1


def lexicon_check(genre_terms: DataFrame) -> DataFrame:
    """Status of each distinct (genre, keyword) entry of a hand-kept lexicon.

    The first reason that applies: ``unknown_genre`` unless the genre is
    exactly one of the 16 names; ``no_keyword`` for a null, empty or blank
    keyword; ``other_genre`` for OTHER, which stands for no genre; otherwise
    ``accepted``.  Keywords are kept exactly as written.  Columns: genre,
    keyword, status, n_entries.
    """
    status = (
        F.when(~F.col("genre").isin(*GENRES) | F.col("genre").isNull(), F.lit("unknown_genre"))
        .when(F.col("keyword").isNull() | (F.trim(F.col("keyword")) == ""), F.lit("no_keyword"))
        .when(F.col("genre") == "OTHER", F.lit("other_genre"))
        .otherwise(F.lit("accepted"))
    )
    return (
        genre_terms.groupBy("genre", "keyword")
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .select("genre", "keyword", status.alias("status"), "n_entries")
    )


def accepted_lexicon(genre_terms: DataFrame) -> DataFrame:
    """The accepted entries of a hand-kept lexicon, each once, as (genre_ord, genre, keyword)."""
    checked = lexicon_check(genre_terms).where(F.col("status") == "accepted")
    return checked.select(
        genre_ordinal(F.col("genre")).alias("genre_ord"), "genre", "keyword"
    )
