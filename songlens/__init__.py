"""songlens: song-catalogue analytics on Apache Spark.

The library turns raw tab-separated song records (or an already typed songs
table) into three analyses and the reports around them:

* the loudness trend: mean loudness of songs per release year;
* minor against major: loudness and tempo histograms of minor-key and
  major-key songs;
* genre crossover: each song gets a primary and a secondary genre from its
  weighted artist terms, and the crossover matrix says, for the songs of a
  primary genre, which share has each secondary genre.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scan and
plan partial aggregation.  Sub-packages:

``functions``  column expressions (number parsing, rounding, tempo classes, lists)
``sources``    reading song files and tables, numbering lines, parsing records
``operators``  the analyses, genre classification, crossover and quality reports
``plans``      whole jobs over a folder of song files, and table-level queries
``streaming``  the jobs kept current as new song files land
"""

__version__ = "0.1.0"
