"""End-to-end jobs over the review platform's tables.

Each job takes the SparkSession and the folder that holds the tables, plus
its parameters, and returns a DataFrame. Jobs that must leave files behind
(pair CSVs, reports, validation tables) write them below ``out_dir``, which
defaults to a fresh folder under ``spark.checkpoint.dir``.
"""
