"""tally: batch and streaming analytics on Spark DataFrames.

Analyses of ball-by-ball cricket data, a film and TV catalogue, bank client
records, exam scores and plain text, built from small composable DataFrame
operators.  Every function returns a lazy DataFrame; nothing is collected to
the Spark driver, so the work is planned by Catalyst and runs on executors.

Layout:
    tally.sources    readers and writers (Parquet tables, CSV, text, ORC)
    tally.functions  column expressions (exact rounding, words, years, lists)
    tally.operators  reusable table operators (ranking, profiles, sequences,
                     change-feed merge, sketches, graph and rating replays)
    tally.plans      the analyses, one function per query, plus jobs that
                     read a folder of tables and run them
    tally.streaming  Structured Streaming jobs over the delivery feed and text
"""

__version__ = "0.1.0"
