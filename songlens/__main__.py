"""Run a song job from the command line.

    python -m songlens trend    INPUT OUT [--strict]
    python -m songlens modes    INPUT OUT [--strict]
    python -m songlens genres   INPUT OUT [--strict]
    python -m songlens labels   INPUT OUT [--strict]
    python -m songlens ingest   INPUT OUT [--strict]
    python -m songlens stream-<job> INPUT OUT CHECKPOINT [--every SECONDS | --once]
                                         (job: trend, modes, genres, labels, ingest, set-aside)

INPUT is a folder tree of song files.  Batch jobs write their result and the
lines they set aside under OUT (replacing earlier output); streams keep OUT
current and keep their progress in CHECKPOINT.  A stream watches INPUT and
starts a micro-batch every SECONDS (default 60) until stopped; with --once it
processes what has arrived and exits.  Spark settings come from
spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from songlens.plans import jobs
from songlens.runtime import build_session
from songlens.streaming import song_streams

STREAMS = {
    "stream-trend": song_streams.loudness_trend_stream,
    "stream-modes": song_streams.mode_histograms_stream,
    "stream-genres": song_streams.genre_crossover_stream,
    "stream-labels": song_streams.genre_labels_stream,
    "stream-ingest": song_streams.song_ingest_stream,
    "stream-set-aside": song_streams.set_aside_stream,
}
BATCH = ("trend", "modes", "genres", "labels", "ingest")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="songlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*BATCH, *STREAMS])
    parser.add_argument("input")
    parser.add_argument("out")
    parser.add_argument("checkpoint", nargs="?")
    parser.add_argument("--strict", action="store_true", help="fail the whole job on the first bad line")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument(
        "--max-file-age", default=song_streams.NEVER_TOO_OLD, help="skip files older than the newest one by more than this"
    )
    parser.add_argument("--every", type=int, default=60, help="seconds between micro-batches of a stream")
    parser.add_argument("--once", action="store_true", help="process the files that have arrived, then stop")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job in STREAMS:
        if not args.checkpoint:
            parser.error("streams need a CHECKPOINT folder")
        trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.every} seconds"}
        STREAMS[args.job](
            spark,
            args.input,
            args.out,
            args.checkpoint,
            trigger=trigger,
            max_files_per_trigger=args.max_files_per_trigger,
            max_file_age=args.max_file_age,
        ).awaitTermination()
        return 0
    if args.job == "trend":
        job = jobs.loudness_trend_job(spark, args.input, strict=args.strict)
        job.result.write.mode("overwrite").parquet(f"{args.out}/trend")
    elif args.job == "modes":
        job = jobs.mode_histograms_job(spark, args.input, out=f"{args.out}/series", strict=args.strict)
    elif args.job == "genres":
        job = jobs.genre_crossover_job(spark, args.input, strict=args.strict)
        job.result.write.mode("overwrite").parquet(f"{args.out}/matrix")
        job.extra["table"].write.mode("overwrite").option("header", True).csv(f"{args.out}/table")
    elif args.job == "labels":
        jobs.genre_labels_job(spark, args.input, out=args.out, strict=args.strict)
        return 0
    else:
        jobs.song_ingest_job(spark, args.input, out=args.out, strict=args.strict)
        return 0
    if not args.strict:
        job.set_aside().write.mode("overwrite").parquet(f"{args.out}/set_aside")
    return 0


if __name__ == "__main__":
    sys.exit(main())
